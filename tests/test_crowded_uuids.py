"""A uuid that many rows share: every pair is in the change log, but not on disk."""

import tempfile

import pytest
from tables import bag

import brute
from snaptrail.entities import FUNCTIONS, PROSPECTS
from snaptrail.plans.repair import erase_people
from snaptrail.plans.sync import SyncOptions, SyncStore, sync_frames


def two_runs(spark, spec, versions, **options):
    store = SyncStore(spark, tempfile.mkdtemp(prefix="crowded-"), [spec]).create_tables()
    frames = [(f"2024-01-0{i} 00:00:00", spark.createDataFrame(rows, spec.main_schema())) for i, rows in enumerate(versions, start=1)]
    sync_frames(store, spec, frames, SyncOptions(**options))
    return store


def logged(store):
    return [(r["entity"], r["uuid"], tuple(r["context"]), r["field_name"], r["old_value"], r["new_value"], None)
            for r in store.change_log().collect()]


@pytest.mark.parametrize("options", [{}, {"new_scope": "baseline"}, {"fields": "union"}])
def test_log_of_a_crowded_uuid_is_whole_and_takes_little_room(spark, options):
    versions = [[("nan", f"C{i % 50}", None if i % 7 == 0 else f"f{i + run}") for i in range(100 + run)]
                + [("a", "C1", "IT"), ("a", "C2", "HR"), (f"b{run}", "C1", "IT"), (None, "C3", "Tax")] for run in (0, 1)]
    store = two_runs(spark, FUNCTIONS, versions, **options)
    first, second = ([(r[0], dict(zip(FUNCTIONS.columns, r))) for r in rows] for rows in versions)
    seen = None if "new_scope" in options else {u for u, _ in first if u}
    fields = options.get("fields", "old")
    want = brute.diff("functions", [], first, fields=fields) + brute.diff("functions", first, second, seen=seen, fields=fields)
    assert len(want) > 15_000 and bag(logged(store)) == bag(want)
    files = f"{store.root}/*log/entity=*/run=*/*.parquet"
    assert spark.read.format("binaryFile").load(files).count() > 0
    assert sum(spark.read.parquet(f.path).count() for f in spark.read.format("binaryFile").load(files).select("path").collect()) < 1_000


def test_an_email_is_erased_from_the_log_of_a_crowded_uuid(spark):
    # The people are made up for this test.
    def person(i, run):
        told = {"uuid": "nan", "prospect_full_name": f"Person {i}", "prospect_email": f"p{i + run}@example.org"}
        return tuple(told.get(c) for c in PROSPECTS.columns)

    store = two_runs(spark, PROSPECTS, [[person(i, run) for i in range(30)] for run in (0, 1)])
    email = "p5@example.org"
    before = logged(store)
    erase_people(store, spark.createDataFrame([(1, email)], "request_id bigint, email string"))
    want = [r for r in before if email not in r[4:6]]
    assert len(want) < len(before) and bag(logged(store)) == bag(want)
