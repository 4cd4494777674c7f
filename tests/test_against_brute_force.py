"""The Spark jobs against plain-Python loops over the same rows, on the small
table copy with nulls, repeated rows and repeated keys, and on sf0.001."""

import pytest
from tables import bag

import brute
from snaptrail.jobs import history_jobs, sync_jobs


def log_rows(df):
    return [(r["entity"], r["uuid"], tuple(r["context"]), r["field_name"], r["old_value"], r["new_value"],
             r["changed_at"]) for r in df.collect()]


@pytest.mark.parametrize("fields", ["old", "union"])
def test_history_replay_log(spark, odd, fields):
    got = log_rows(history_jobs.replay_log(spark, odd, fields=fields))
    assert bag(got) == bag(brute.replay(odd, fields=fields))


def test_all_entities_sync(spark, odd):
    got = log_rows(sync_jobs.all_entities_sync(spark, odd))
    want = brute.sync_all(odd)
    assert len(got) == len(want)
    assert bag(got) == bag(want)


@pytest.mark.parametrize("job,kw", [
    ("sync_baseline_this_run", {"baseline": "this_run"}),
    ("sync_new_scope_baseline", {"new_scope": "baseline"}),
    ("sync_legacy_missing_as_nan", {"missing_as": "nan"}),
])
def test_sync_variants(spark, sf0001, job, kw):
    got = log_rows(getattr(sync_jobs, job)(spark, sf0001))
    assert bag(got) == bag(brute.sync_all(sf0001, **kw))


def test_validation_matches(spark, odd):
    from snaptrail.jobs import sheet_jobs
    got = {r["export_id"]: r["reason"] for r in sheet_jobs.export_validation(spark, odd).collect()}
    assert got == brute.validate(brute.clean_exports(odd))


def test_clean_export_matches(spark, odd):
    from snaptrail.jobs import sheet_jobs
    got = [(r["export_id"], tuple(sorted(r["record"].items()))) for r in
           sheet_jobs.sheet_clean_export(spark, odd).collect()]
    want = [(eid, tuple(sorted(rec.items()))) for eid, (_, _, _, recs) in brute.clean_exports(odd).items()
            for rec in recs]
    assert bag(got) == bag(want)


def test_restart_after_stops_equals_uninterrupted_run(spark, odd):
    got = log_rows(sync_jobs.sync_restart_after_failure(spark, odd))
    assert bag(got) == bag(brute.sync_all(odd))


def test_sync_cycle_loads_each_newest_export(spark, odd):
    got = log_rows(sync_jobs.sync_cycle(spark, odd))
    assert bag(got) == bag(brute.sync_all(odd, newest_only=True))
