"""Six consecutive stored runs of the functions entity, checked row by row.

Covers: the first load logging every row as new, all three change kinds, a
deleted key that returns (not logged by default), deleting everything, empty
main tables that leave the baseline at an older run, and null transitions.
"""

import tempfile

import pytest

from snaptrail.entities import FUNCTIONS
from snaptrail.operators.history import state_as_of
from snaptrail.plans.sync import STEPS, SyncOptions, SyncStopped, SyncStore, sync_frames

NEW, DEL = FUNCTIONS.new_tag, FUNCTIONS.deleted_tag
TS = ["2024-01-0%d 00:00:00" % i for i in range(1, 7)]
INPUTS = [
    [("f1", "C1", "IT"), ("f2", "C1", "HR"), ("f3", "C2", None)],
    [("f1", "C9", "Cloud"), ("f3", "C2", "Legal"), ("f4", "C3", "Sales")],
    [("f1", "C9", "Cloud"), ("f2", "C1", "People"), ("f3", "C2", None), ("f4", "C3", "Sales")],
    [],
    [],
    [("f1", "C9", "Cloud")],
]
# (uuid, cn_unique_key, function_name, field_name, old_value, new_value) per run.
EXPECTED = [
    {("f1", "C1", "IT", NEW, None, "IT"), ("f2", "C1", "HR", NEW, None, "HR"), ("f3", "C2", None, NEW, None, None)},
    {("f1", "C9", "Cloud", "cn_unique_key", "C1", "C9"), ("f1", "C9", "Cloud", "function_name", "IT", "Cloud"),
     ("f3", "C2", "Legal", "function_name", None, "Legal"), ("f4", "C3", "Sales", NEW, None, "Sales"),
     ("f2", "C1", "HR", DEL, "HR", None)},
    {("f3", "C2", None, "function_name", "Legal", None)},
    {("f1", "C9", "Cloud", DEL, "Cloud", None), ("f2", "C1", "People", DEL, "People", None),
     ("f3", "C2", None, DEL, None, None), ("f4", "C3", "Sales", DEL, "Sales", None)},
    {("f1", "C9", "Cloud", DEL, "Cloud", None), ("f2", "C1", "People", DEL, "People", None),
     ("f3", "C2", None, DEL, None, None), ("f4", "C3", "Sales", DEL, "Sales", None)},
    {("f2", "C1", "People", DEL, "People", None), ("f3", "C2", None, DEL, None, None),
     ("f4", "C3", "Sales", DEL, "Sales", None)},
]


def frames(spark):
    return [(TS[i], spark.createDataFrame(rows, FUNCTIONS.main_schema())) for i, rows in enumerate(INPUTS)]


def run(spark, options=SyncOptions(), one_by_one=True):
    store = SyncStore(spark, tempfile.mkdtemp(prefix="golden-"), [FUNCTIONS]).create_tables()
    fr = frames(spark)
    if one_by_one:
        for f in fr:
            sync_frames(store, FUNCTIONS, [f], options)
    else:
        sync_frames(store, FUNCTIONS, fr, options)
    return store


def per_run(store):
    out = [set() for _ in TS]
    for r in store.change_log().collect():
        day = r["changed_at"].day
        out[day - 1].add((r["uuid"], *r["context"], r["field_name"], r["old_value"], r["new_value"]))
    return out


@pytest.mark.parametrize("one_by_one", [True, False])
def test_golden_default(spark, one_by_one):
    store = run(spark, one_by_one=one_by_one)
    assert per_run(store) == EXPECTED
    sizes = [r["n"] for r in store.history().groupBy("run").count().withColumnRenamed("count", "n")
             .orderBy("run").collect()]
    assert sizes == [3, 3, 4]          # runs 2, 3 and 4 archived non-empty states
    assert store.main("functions").count() == 1


def test_golden_new_scope_baseline(spark):
    got = per_run(run(spark, SyncOptions(new_scope="baseline")))
    assert got[2] == EXPECTED[2] | {("f2", "C1", "People", NEW, None, "People")}
    assert got[:2] == EXPECTED[:2] and got[3:] == EXPECTED[3:]


def test_golden_this_run_baseline(spark):
    got = per_run(run(spark, SyncOptions(new_scope="baseline", baseline="this_run")))
    assert got[4] == set()
    assert got[5] == {("f1", "C9", "Cloud", NEW, None, "Cloud")}


def test_state_between_runs_is_the_replaced_state(spark):
    store = run(spark)
    from pyspark.sql import functions as F
    h = store.history().select("entity", "snapshot_at", "uuid", "data")
    m = store.main_states(["functions"])
    rows = state_as_of(h, m, "2024-01-02 12:00:00").collect()
    got = {(r["uuid"], r["data"]["cn_unique_key"], r["data"]["function_name"]) for r in rows}
    assert got == set(INPUTS[1])
    assert {r["as_of"].day for r in rows} == {3}
    assert F is not None


@pytest.mark.parametrize("step", STEPS)
def test_restart_after_each_write_gives_the_same_tables(spark, step):
    ref = run(spark, one_by_one=False)
    store = SyncStore(spark, tempfile.mkdtemp(prefix="restart-"), [FUNCTIONS]).create_tables()
    fr = frames(spark)
    with pytest.raises(SyncStopped):
        sync_frames(store, FUNCTIONS, fr, stop_after=step)
    # A rerun first finishes the stopped batch; nothing is doubled.
    sync_frames(store, FUNCTIONS, fr)
    assert per_run(store) == per_run(ref)
    cols = ["snapshot_at", "uuid", "run"]
    assert sorted(map(tuple, store.history().select(*cols).collect())) == \
        sorted(map(tuple, ref.history().select(*cols).collect()))
    assert sorted(map(tuple, store.main("functions").collect())) == \
        sorted(map(tuple, ref.main("functions").collect()))


def test_restart_keeps_what_finished_steps_wrote(spark):
    store = SyncStore(spark, tempfile.mkdtemp(prefix="restart-"), [FUNCTIONS]).create_tables()
    with pytest.raises(SyncStopped):
        sync_frames(store, FUNCTIONS, frames(spark), stop_after="log")
    before = sorted(store.history().inputFiles()), sorted(store.change_log().inputFiles())
    sync_frames(store, FUNCTIONS, frames(spark))
    assert (sorted(store.history().inputFiles()), sorted(store.change_log().inputFiles())) == before


def test_rows_of_a_run_do_not_meet_in_one_task(spark, monkeypatch):
    from snaptrail.plans import sync
    write, plans = sync.write_table, []

    def watched(df, path, **how):
        if path.endswith("/history"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, **how)

    monkeypatch.setattr(sync, "write_table", watched)
    run(spark, one_by_one=False)
    assert plans and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
