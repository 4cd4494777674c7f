"""Three-way merge of table states: takes back what one load did and keeps what came after."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..functions.payload import by_entity, payload_get, run_timestamp
from ..spec import EntitySpec
from .history import snapshot_times


def states_around(history: DataFrame, mains: DataFrame, bad_at) -> DataFrame:
    """Rows of the three states that matter, ``[entity, side, uuid, data]``: ``before`` and ``after``
    each entity's first load at or after ``bad_at``, and ``now``. Entities without one only have ``now``."""
    bad = snapshot_times(history).where(F.col("snapshot_at") >= run_timestamp(bad_at)).groupBy("entity") \
        .agg(F.min_by(F.struct("snapshot_at", "next_at"), "snapshot_at").alias("run")).collect()
    time = lambda r, name: F.col("snapshot_at") == run_timestamp(r["run"][name])
    side = F.lit(None).cast("string")
    for r in bad:
        own = F.when(time(r, "snapshot_at"), "before")
        side = F.when(F.col("entity") == r["entity"], own.when(time(r, "next_at"), "after") if r["run"]["next_at"] else own).otherwise(side)
    rows = history.withColumn("side", side).where(F.col("side").isNotNull())
    # A load that no other followed left the current state.
    last = [r["entity"] for r in bad if not r["run"]["next_at"]]
    rows = rows.select("entity", "side", "uuid", "data").unionByName(mains.select("entity", F.lit("now").alias("side"), "uuid", "data"))
    return rows.unionByName(mains.where(F.col("entity").isin(last)).select("entity", F.lit("after").alias("side"), "uuid", "data"))


def undo(states: DataFrame, specs: Iterable[EntitySpec] | None = None) -> tuple[DataFrame, DataFrame]:
    """The repaired tables ``[entity, uuid, data]``, and the cells that the load changed but that
    were edited again since and so keep their value: ``[entity, uuid, field_name, before, after, now]``.

    Rows without a uuid, or whose uuid some state repeats, stay as they are now."""
    specs = list(ENTITIES.values()) if specs is None else list(specs)
    columns = by_entity(F.col("entity"), specs, lambda s: F.map_from_arrays(
        F.array(*map(F.lit, s.columns)), F.array(*[payload_get("data", c) for c in s.columns])))
    states = states.withColumn("data", columns)
    key = ["entity", "uuid"]
    of = lambda side, value: F.first(F.when(F.col("side") == side, value), ignorenulls=True).alias(side)
    count = lambda side: F.count_if(F.col("side") == side)
    records = states.where(F.col("uuid").isNotNull()).groupBy(*key).agg(
        *[of(s, F.col("data")) for s in ("before", "after", "now")], F.greatest(*map(count, ("before", "after", "now"))).alias("most"))
    current = states.where(F.col("side") == "now").select(*key, "data")
    stay = current.where(F.col("uuid").isNull()).unionByName(current.join(records.where("most > 1").select(*key), key, "left_semi"))

    single = records.where("most = 1")
    before, after, now = map(F.col, ("before", "after", "now"))
    has: dict[str, Column] = {c: F.col(c).isNotNull() for c in ("before", "after", "now")}
    untouched = F.map_values(now).eqNullSafe(F.map_values(after))
    merged = F.transform_values(now, lambda c, v: F.when(v.eqNullSafe(payload_get(after, c)), payload_get(before, c)).otherwise(v))
    repaired = F.when(has["before"] & has["after"] & has["now"], merged) \
        .when(~has["before"] & has["after"] & has["now"] & untouched, None) \
        .when(has["before"] & ~has["after"] & ~has["now"], before).otherwise(now)
    tables = stay.unionByName(single.select(*key, repaired.alias("data")).where(F.col("data").isNotNull()))

    cells = single.where(has["before"] & has["after"] & has["now"]).select(*key, "before", "after", F.explode("now").alias("field_name", "now"))
    old, new = payload_get("before", F.col("field_name")), payload_get("after", F.col("field_name"))
    kept = cells.where(~old.eqNullSafe(new) & ~F.col("now").eqNullSafe(new)).select(*key, "field_name", old.alias("before"), new.alias("after"), "now")
    return tables, kept
