"""Operators over archived snapshots.

History rows are ``[entity, snapshot_at, uuid, data]``. A snapshot stamped
``s`` is the state that was *replaced* at ``s``; the newest state lives only in
the main table. The helpers here turn main tables into history rows, pick
baselines, walk the sequence of states and replay the change log that every
past run would have written -- all as one plan over all entities.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..functions.payload import match_key, row_to_payload, run_timestamp
from ..spec import LOG_COLUMNS, EntitySpec
from .changes import KINDS, diff_states, first_seen_keys
from ..sources.store import stored


def main_as_state(main: DataFrame, spec: EntitySpec) -> DataFrame:
    """A main table as entity-tagged rows ``[entity, uuid, data]``; ``data``
    holds every spec column, null where the table lacks it."""
    have = set(main.columns)
    cols = [F.col(c).cast("string") if c in have else F.lit(None).cast("string") for c in spec.columns]
    packed = F.map_from_arrays(F.array(*[F.lit(c) for c in spec.columns]), F.array(*cols))
    key = F.col(spec.key).cast("string") if spec.key in have else F.lit(None).cast("string")
    return main.select(F.lit(spec.name).alias("entity"), key.alias("uuid"), packed.alias("data"))


def mains_as_states(mains: Mapping[str, DataFrame], specs: Iterable[EntitySpec] | None = None) -> DataFrame:
    """Several main tables as one ``[entity, uuid, data]`` DataFrame."""
    specs = list(ENTITIES.values()) if specs is None else list(specs)
    out = None
    for s in specs:
        if s.name not in mains:
            continue
        part = main_as_state(mains[s.name], s)
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_rows(main: DataFrame, spec: EntitySpec, run_ts) -> DataFrame:
    """The outgoing main table as history rows ``[entity, snapshot_at, uuid, data]``."""
    return main_as_state(main, spec).select(
        "entity", run_timestamp(run_ts).alias("snapshot_at"), "uuid", "data")


def snapshot_times(history: DataFrame) -> DataFrame:
    """Distinct snapshot times per entity with the previous and next one:
    ``[entity, snapshot_at, prev_at, next_at]``. One row per snapshot, so it is
    as small as the number of runs."""
    w = Window.partitionBy("entity").orderBy("snapshot_at")
    return (history.select("entity", "snapshot_at").distinct()
            .withColumn("prev_at", F.lag("snapshot_at").over(w))
            .withColumn("next_at", F.lead("snapshot_at").over(w)))


def latest_snapshot_time(history: DataFrame) -> DataFrame:
    """``[entity, snapshot_at]``: the greatest snapshot time per entity."""
    return history.groupBy("entity").agg(F.max("snapshot_at").alias("snapshot_at"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """History rows of each entity's latest snapshot (the next run's baseline).

    The latest times are one value per entity, fetched first and bound as
    literals, so the filter reaches the scan and prunes stored partitions."""
    return _snapshots_at(history, latest_snapshot_time(history).collect())


def _snapshots_at(history: DataFrame, times) -> DataFrame:
    """History rows of one snapshot per entity, given as rows of entity and time."""
    cond = F.lit(False)
    for r in times:
        cond |= (F.col("entity") == F.lit(r["entity"])) & (F.col("snapshot_at") == run_timestamp(r["snapshot_at"]))
    return history.where(cond)


def detect_changes(
    history: DataFrame,
    current: DataFrame,
    run_ts,
    *,
    new_scope: str = "history",
    fields: str = "old",
    kinds: Iterable[str] = ("changed", "new", "deleted"),
    specs: Iterable[EntitySpec] | None = None,
) -> DataFrame:
    """The log one run writes: each entity's current rows ``[entity, uuid,
    data]`` against its latest snapshot. New rows are judged against all
    history (``new_scope="history"``) or the baseline only (``"baseline"``)."""
    ts = run_timestamp(run_ts)
    base = latest_snapshot(history).select("entity", ts.alias("changed_at"), "uuid", "data")
    cur = current.select("entity", ts.alias("changed_at"), "uuid", "data")
    seen = None
    if new_scope == "history":
        seen = history.select("entity", "uuid")
    elif new_scope != "baseline":
        raise ValueError(f"new_scope must be 'history' or 'baseline', not {new_scope!r}")
    return diff_states(base, cur, seen=seen, fields=fields, kinds=kinds, specs=specs).select(*LOG_COLUMNS)


def match_on_key(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Current rows paired with their archived versions (inner equi-join on
    entity and uuid; a null uuid matches nothing; repeats pair up fully):
    ``[entity, uuid, old_data, new_data]``."""
    b = baseline.where(F.col("uuid").isNotNull()).select("entity", "uuid", F.col("data").alias("old_data"))
    n = current.where(F.col("uuid").isNotNull()).select("entity", "uuid", F.col("data").alias("new_data"))
    return b.join(n, ["entity", "uuid"], "inner")


def never_seen_keys(current: DataFrame, history: DataFrame) -> DataFrame:
    """Current rows whose uuid is null or absent from all of the entity's history."""
    keys = history.where(F.col("uuid").isNotNull()).select("entity", "uuid").distinct()
    keyed = current.where(F.col("uuid").isNotNull()).join(keys, ["entity", "uuid"], "left_anti")
    return keyed.unionByName(current.where(F.col("uuid").isNull())).select("entity", "uuid", "data")


def vanished_keys(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Baseline rows whose uuid is null or has no current row."""
    keys = current.where(F.col("uuid").isNotNull()).select("entity", "uuid")
    keyed = baseline.where(F.col("uuid").isNotNull()).join(keys, ["entity", "uuid"], "left_anti")
    return keyed.unionByName(baseline.where(F.col("uuid").isNull())).select("entity", "uuid", "data")


def replay_transitions(history: DataFrame, mains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Baseline and current rows for every stored transition, keyed by
    ``(entity, changed_at)`` with ``changed_at`` the baseline's snapshot time:
    each snapshot is compared with the next one, the latest with main."""
    times = stored(snapshot_times(history))
    baseline = history.select("entity", F.col("snapshot_at").alias("changed_at"), "uuid", "data")
    successor = times.where(F.col("prev_at").isNotNull()).select(
        "entity", "snapshot_at", F.col("prev_at").alias("changed_at"))
    cur_hist = history.join(successor, ["entity", "snapshot_at"]).select(
        "entity", "changed_at", "uuid", "data")
    last = times.where(F.col("next_at").isNull()).select("entity", F.col("snapshot_at").alias("changed_at"))
    cur_main = mains.join(last, "entity").select("entity", "changed_at", "uuid", "data")
    return baseline, cur_hist.unionByName(cur_main)


def history_replay_log(history: DataFrame, mains: DataFrame, *, fields: str = "old", kinds: Iterable[str] = KINDS) -> DataFrame:
    """The change log every past run would have written, rebuilt from the
    snapshots and current main. ``changed_at`` is the baseline's snapshot time;
    a key counts as archived from its first snapshot on; the legacy ``nan``
    uuid never matches."""
    baseline, current = replay_transitions(history, mains)
    seen = first_seen_keys(history, nan_is_null=True)
    return diff_states(baseline, current, seen=seen, fields=fields, nan_is_null=True, kinds=kinds).select(*LOG_COLUMNS)


def state_as_of(history: DataFrame, mains: DataFrame, ts) -> DataFrame:
    """Each entity's table as it stood at ``ts``: the earliest snapshot later
    than ``ts``, else main. ``[entity, as_of, uuid, data]``; ``as_of`` is null
    for rows taken from main."""
    t = run_timestamp(ts)
    pick = (history.select("entity", "snapshot_at").where(F.col("snapshot_at") > t)
            .groupBy("entity").agg(F.min("snapshot_at").alias("snapshot_at")).collect())
    from_hist = _snapshots_at(history, pick)
    from_hist = from_hist.select("entity", F.col("snapshot_at").alias("as_of"), "uuid", "data")
    from_main = mains.where(~F.col("entity").isin([r["entity"] for r in pick])).select(
        "entity", F.lit(None).cast("timestamp_ntz").alias("as_of"), "uuid", "data")
    return from_hist.unionByName(from_main)


def state_diff_between_times(history: DataFrame, mains: DataFrame, t1, t2) -> DataFrame:
    """Changed, new and deleted rows between the states at ``t1`` and ``t2``."""
    ts2 = run_timestamp(t2)
    base = state_as_of(history, mains, t1).select("entity", ts2.alias("changed_at"), "uuid", "data")
    cur = state_as_of(history, mains, t2).select("entity", ts2.alias("changed_at"), "uuid", "data")
    return diff_states(base, cur, seen=None, nan_is_null=True).select(*LOG_COLUMNS)


def new_rows_latest_snapshot(history: DataFrame, current: DataFrame, run_ts) -> DataFrame:
    """Current rows whose uuid is missing from the latest snapshot only, so a
    returning key is new again."""
    ts = run_timestamp(run_ts)
    base = latest_snapshot(history).select("entity", ts.alias("changed_at"), "uuid", "data")
    cur = current.select("entity", ts.alias("changed_at"), "uuid", "data")
    return diff_states(base, cur, seen=None, kinds=("new",)).select(*LOG_COLUMNS)


def seen_keys_table(history: DataFrame) -> DataFrame:
    """Every archived key with first and last sighting and snapshot count."""
    return (history.where(F.col("uuid").isNotNull())
            .groupBy("entity", "uuid")
            .agg(F.min("snapshot_at").alias("first_seen"),
                 F.max("snapshot_at").alias("last_seen"),
                 F.countDistinct("snapshot_at").alias("n_snapshots")))


def prune_history(history: DataFrame, cutoff) -> DataFrame:
    """History without snapshots older than ``cutoff``; the snapshot in force
    at the cutoff is stamped at or after it, so later states are unaffected."""
    return history.where(F.col("snapshot_at") >= run_timestamp(cutoff))


def clean_legacy_nan(history: DataFrame) -> DataFrame:
    """The older loader's text ``nan`` (exact, case-sensitive) as a true null,
    in the uuid and in every payload value; keys are unchanged."""
    nan = F.lit("nan")
    return history.select(
        "entity", "snapshot_at",
        match_key(F.col("uuid"), nan_is_null=True).alias("uuid"),
        F.transform_values("data", lambda k, v: F.when(v == nan, F.lit(None).cast("string")).otherwise(v))
        .alias("data"))


def explode_payload(history: DataFrame) -> DataFrame:
    """One row per archived cell, null values included."""
    return history.select("entity", "snapshot_at", "uuid",
                          F.explode("data").alias("field_name", "value"))


__all__ = [
    "main_as_state", "mains_as_states", "snapshot_rows", "snapshot_times", "latest_snapshot_time",
    "latest_snapshot", "detect_changes", "replay_transitions", "history_replay_log", "state_as_of",
    "state_diff_between_times", "new_rows_latest_snapshot", "seen_keys_table", "prune_history",
    "clean_legacy_nan", "explode_payload", "row_to_payload",
]
