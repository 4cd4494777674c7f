"""Change logs of a sequence of loads, computed as one plan.

Loading exports ``1..k`` of an entity one after another is a chain of states:
``S0`` is the stored main table and ``Si`` the cleaned rows of load ``i``. Run
``i`` archives ``S(i-1)`` (when it has rows), replaces main by ``Si`` and logs
``Si`` against its baseline. Because every state is known up front, the logs
of all runs of all entities are one ``diff_states`` call keyed by
``(entity, run_seq)`` -- no driver loop over runs and no re-reading of tables
the previous run wrote.

Inputs are entity-tagged: ``history [entity, snapshot_at, uuid, data]``,
``main [entity, uuid, data]``, ``runs [entity, run_seq, run_ts, export_id]``
(one row per accepted load, ``run_seq`` from 1 in run order) and
``loads [entity, run_seq, uuid, data]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.changes import KINDS, cells_to_compare, diff_states
from ..operators.history import latest_snapshot
from ..sources.store import stored

RUN_KEYS = ["entity", "run_seq", "changed_at", "export_id"]
# A uuid with more rows than this on both sides of a run is crowded.
CROWD = 20


def chain_states(main: DataFrame, loads: DataFrame) -> DataFrame:
    """All states ``[entity, state, uuid, data]``: main is state 0."""
    return main.select("entity", F.lit(0).alias("state"), "uuid", "data").unionByName(
        loads.select("entity", F.col("run_seq").alias("state"), "uuid", "data"))


def archived_rows(main: DataFrame, loads: DataFrame, runs: DataFrame) -> DataFrame:
    """The snapshot each run writes: state ``i-1`` stamped with run ``i``'s
    time. ``[entity, run_seq, export_id, snapshot_at, uuid, data]``."""
    r = stored(runs.select("entity", (F.col("run_seq") - 1).alias("state"), "run_seq", "export_id",
                          F.col("run_ts").alias("snapshot_at")))
    return chain_states(main, loads).join(r, ["entity", "state"]).select(
        "entity", "run_seq", "export_id", "snapshot_at", "uuid", "data")


def baseline_plan(main: DataFrame, loads: DataFrame, runs: DataFrame, mode: str = "latest") -> DataFrame:
    """Which state each run compares with: ``[entity, run_seq, base_state]``.
    ``latest``: the newest snapshot in history after archiving, i.e. the last
    non-empty state before the run, else the stored latest snapshot
    (``base_state`` -1). ``this_run``: the state the run archived, even empty."""
    if mode == "this_run":
        return runs.select("entity", "run_seq", (F.col("run_seq") - 1).alias("base_state"))
    if mode != "latest":
        raise ValueError(f"baseline must be 'latest' or 'this_run', not {mode!r}")
    non_empty = chain_states(main, loads).select("entity", "state").distinct()
    r = runs.select("entity", "run_seq")
    cand = r.join(non_empty, (r["entity"] == non_empty["entity"]) & (non_empty["state"] < r["run_seq"]),
                  "left").select(r["entity"], r["run_seq"], non_empty["state"])
    return cand.groupBy("entity", "run_seq").agg(F.coalesce(F.max("state"), F.lit(-1)).alias("base_state"))


def crowded_uuids(states: DataFrame, plan: DataFrame) -> DataFrame:
    """``[entity, run_seq, uuid]``: uuids that many rows share both in a run's load and in its baseline."""
    often = stored(states.where(F.col("uuid").isNotNull()).groupBy("entity", "state", "uuid").count().where(F.col("count") > CROWD)
                   .select("entity", "state", "uuid"))
    runs = plan.select("entity", "run_seq", F.col("base_state").alias("state"))
    return often.join(runs, ["entity", "state"]).drop("state").join(often.withColumnRenamed("state", "run_seq"), ["entity", "run_seq", "uuid"])


def chain_log(history: DataFrame, main: DataFrame, runs: DataFrame, loads: DataFrame, *,
              baseline: str = "latest", new_scope: str = "history", fields: str = "old",
              seen_keys: DataFrame | None = None, specs=None) -> tuple[DataFrame, DataFrame | None]:
    """Log rows of every run: ``[entity, run_seq, changed_at, export_id, uuid,
    context, field_name, old_value, new_value]`` with ``changed_at`` the run time.
    ``seen_keys [entity, uuid]`` (keys archived before the batch) replaces a
    scan of every history row when given.

    Every pair of rows with one uuid is compared, so the changed cells of a crowded uuid
    grow with the square of its rows. They are not among the log rows: the second result
    has the cells that ``compare_cells`` makes them from, or is ``None`` if no uuid is crowded."""
    run_tag = stored(runs.select("entity", "run_seq", F.col("run_ts").alias("changed_at"), "export_id"))
    plan = stored(baseline_plan(main, loads, runs, baseline).join(run_tag, ["entity", "run_seq"]))
    archived_last = latest_snapshot(history).select("entity", F.lit(-1).alias("state"), "uuid", "data")
    states = chain_states(main, loads).unionByName(archived_last)
    base = states.join(plan.withColumnRenamed("base_state", "state"), ["entity", "state"]).select(
        *RUN_KEYS, "uuid", "data")
    cur = loads.join(run_tag, ["entity", "run_seq"]).select(*RUN_KEYS, "uuid", "data")
    seen = None
    if new_scope == "history":
        # A key is archived for run i if stored history or a state before i holds it.
        archived = history if seen_keys is None else seen_keys
        seen = (archived.select("entity", "uuid", F.lit(0).alias("_seq"))
                .unionByName(chain_states(main, loads)
                             .select("entity", "uuid", (F.col("state") + 1).alias("_seq")))
                .where(F.col("uuid").isNotNull())
                .groupBy("entity", "uuid").agg(F.min("_seq").alias("first_seen")))
    elif new_scope != "baseline":
        raise ValueError(f"new_scope must be 'history' or 'baseline', not {new_scope!r}")
    how = {"by": RUN_KEYS, "seen": seen, "seen_until": "run_seq", "fields": fields, "specs": specs}
    crowded = stored(crowded_uuids(states, plan))
    if crowded.isEmpty():
        return diff_states(base, cur, **how), None
    key = ["entity", "run_seq", "uuid"]
    # Crowded rows have partners, so none is deleted; whether a row is new depends on all of the baseline.
    log = diff_states(base.join(crowded, key, "left_anti"), cur, kinds=set(KINDS) - {"new"}, **how).unionByName(
        diff_states(base, cur, kinds={"new"}, **how))
    both = [s.join(crowded, key, "left_semi") for s in (base, cur)]
    return log, cells_to_compare(*both, RUN_KEYS, fields, specs)
