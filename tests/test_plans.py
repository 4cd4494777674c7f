"""Plans of the heaviest jobs: how often they read their tables."""

from collections import Counter

from tables import data_root

from snaptrail.entities import ENTITIES
from snaptrail.jobs import history_jobs


def scans(df) -> Counter:
    """Leaf relations of the optimized plan by table name."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    found = Counter()
    for k in range(leaves.size()):
        files = leaves.apply(k).relation().location().rootPaths()
        found[files.apply(0).getName().removesuffix(".parquet")] += 1
    return found


def test_changes_read_main_tables_twice_and_history_at_most_three_times(spark):
    found = scans(history_jobs.detect_changes(spark, str(data_root() / "sf0.001")))
    assert all(found[f"{name}_main"] == 2 for name in ENTITIES)
    assert found["main_history"] <= 3


def test_new_and_deleted_rows_are_found_without_moving_payloads(spark):
    from snaptrail.jobs.history_jobs import replay_log
    folder = str(data_root() / "sf0.001")
    some = replay_log(spark, folder, kinds=("new", "deleted"))
    joins = [line for line in some._jdf.queryExecution().optimizedPlan().toString().splitlines() if " AS _new#" in line]
    assert not joins
    tags = [t for e in ENTITIES.values() for t in (e.new_tag, e.deleted_tag)]
    every = replay_log(spark, folder)
    rows = lambda df: Counter(map(repr, df.collect()))
    assert rows(some) == rows(every.where(every.field_name.isin(tags)))


def test_cells_of_unchanged_rows_are_not_looked_up(spark):
    plan = history_jobs.replay_log(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Generate explode(", 1)[1]
    assert "map_values(data" in below and "<=> map_values(_new" in below


def test_snapshots_are_compared_by_hashes_of_their_rows(spark):
    from snaptrail.operators import archive
    from snaptrail.sources.tables import read_history
    plan = archive.compact(read_history(spark, str(data_root() / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(", 1)[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not any("row#" in k or "uuid#" in k for k in keys)
