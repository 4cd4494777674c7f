"""The archive as differences between consecutive snapshots, and snapshots rebuilt from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .history import snapshot_times
from .snapshots import canonical


def _row_id() -> Column:
    """128 bits of a hash that stand for uuid and data, so that rows are counted without moving them."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct("uuid", canonical().alias("row"))), 256)), 1, 16)


def compact(history: DataFrame) -> DataFrame:
    """``[entity, snapshot_at, uuid, data, copies]``: how many copies of a row each snapshot has
    more than the one before it, where that isn't 0. The first snapshot appears whole.

    Rows are counted by snapshot first. Each count is then added at its own snapshot and
    taken away at the next, so no two snapshots are joined. Only hashes take part in that;
    the rows themselves join the differences once."""
    rows = history.withColumn("id", _row_id())
    counts = rows.groupBy("entity", "snapshot_at", "id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(snapshot_times(history).select("entity", "snapshot_at", "next_at"), ["entity", "snapshot_at"])
    step = F.explode(F.array(F.struct(F.col("snapshot_at").alias("at"), F.col("n").alias("n")), F.struct(F.col("next_at").alias("at"), (-F.col("n")).alias("n"))))
    differences = counts.select("entity", "id", step.alias("step")).where("step.at is not null") \
        .groupBy("entity", "id", F.col("step.at").alias("snapshot_at")).agg(F.sum("step.n").alias("copies")).where("copies != 0")
    distinct = rows.groupBy("entity", "id").agg(F.first(F.struct("uuid", "data")).alias("row"))
    return differences.join(distinct, ["entity", "id"]).select("entity", "snapshot_at", "row.uuid", F.map_from_entries(canonical("row.data")).alias("data"), "copies")


def rebuild(compacted: DataFrame, times: DataFrame) -> DataFrame:
    """``[entity, snapshot_at, uuid, data, copies]``: the distinct rows of every snapshot with their number.

    ``times [entity, snapshot_at]`` lists all snapshots, also those that changed nothing."""
    numbers = times.groupBy("entity").agg(F.array_sort(F.collect_set("snapshot_at")).alias("times"))
    order = Window.partitionBy("entity", "id").orderBy("snapshot_at")
    rows = compacted.withColumn("id", _row_id())
    held = rows.withColumn("n", F.sum("copies").over(order)).withColumn("until", F.lead("snapshot_at").over(order)).where("n != 0")
    during = F.filter("times", lambda t: (t >= F.col("snapshot_at")) & (F.col("until").isNull() | (t < F.col("until"))))
    return held.join(numbers, "entity").select("entity", F.explode(during).alias("snapshot_at"), "uuid", "data", F.col("n").alias("copies"))


def unlike(history: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``[entity, snapshot_at, id, surplus]``: hashes of the rows that rebuilt snapshots have more or less
    often than the archive; none if they are equal."""
    both = history.select("entity", "snapshot_at", "uuid", "data", F.lit(-1).cast("bigint").alias("copies")).unionByName(rebuilt)
    return both.groupBy("entity", "snapshot_at", _row_id().alias("id")).agg(F.sum("copies").alias("surplus")).where("surplus != 0")
