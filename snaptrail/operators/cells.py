"""Questions about single cells and groups of rows over all archived states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import differs, match_key, payload_get
from ..functions.text import collapse_case_space


def without_nan(value: Column) -> Column:
    """An archived value; the older loader's text ``nan`` is a null."""
    return F.when(value != F.lit("nan"), value)


def cell_value_since(history: DataFrame, mains: DataFrame) -> DataFrame:
    """Since when every current cell has held its value, and what stood there before.

    ``[entity, uuid, field_name, value, since, previous_value, kind]`` for every column of
    the current rows whose uuid is filled and never occurs twice in one state. ``kind`` is
    ``edited``, ``added`` with the row, or ``initial`` if no snapshot says otherwise.

    History is joined with the current rows once. Only cells that differ leave that join,
    and the last of them is kept; gaps in a record's life are found from its snapshot times."""
    key = ["entity", "uuid"]
    known = match_key(F.col("uuid"), nan_is_null=True).isNotNull()
    seen = history.where(known).groupBy(*key).agg(F.collect_set("snapshot_at").alias("times"), F.count(F.lit(1)).alias("n"))
    once = mains.where(known).groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.first("data").alias("data")).where("n = 1").drop("n")
    snapshots = history.groupBy("entity").agg(F.collect_set("snapshot_at").alias("all_times"))
    no_times = F.array().cast("array<timestamp_ntz>")
    now = once.join(seen, key, "left").where(F.coalesce(F.col("n") == F.size("times"), F.lit(True))).join(snapshots, "entity", "left").select(
        *key, "data", F.array_max(F.array_except(F.coalesce("all_times", no_times), F.coalesce("times", no_times))).alias("absent"))

    past = history.where(known).select(*key, "snapshot_at", F.col("data").alias("old"))
    later = F.col("absent").isNull() | (F.col("snapshot_at") > F.col("absent"))
    cells = past.join(now, key).where(later).select(*key, "snapshot_at", "old", F.explode("data").alias("field_name", "value"))
    was = without_nan(payload_get("old", F.col("field_name")))
    last = cells.where(differs(was, F.col("value"))).groupBy(*key, "field_name") \
        .agg(F.max(F.struct("snapshot_at", was.alias("value"))).alias("last"))

    edited = F.col("last").isNotNull()
    return now.select(*key, "absent", F.explode("data").alias("field_name", "value")).join(last, [*key, "field_name"], "left").select(
        *key, "field_name", "value", F.coalesce("last.snapshot_at", "absent").alias("since"), F.col("last.value").alias("previous_value"),
        F.when(edited, "edited").when(F.col("absent").isNotNull(), "added").otherwise("initial").alias("kind"))


def headcount_by_country(history: DataFrame, mains: DataFrame) -> DataFrame:
    """``[snapshot_at, country, n_centers, n_active, employees]`` for each state of the centers; main has no time.

    Letter case and outer white space don't matter. A missing country is null. Employees
    add up the cells that are plain numbers; others, such as ``200-500``, are left out."""
    states = history.select("entity", "snapshot_at", "data").unionByName(
        mains.select("entity", F.lit(None).cast("timestamp_ntz").alias("snapshot_at"), "data")).where(F.col("entity") == "centers")
    text = lambda name: collapse_case_space(payload_get("data", name))
    country, staff = text("center_country"), text("center_employees")
    return states.groupBy("snapshot_at", F.when(~country.isin("", "nan"), country).alias("country")).agg(
        F.count(F.lit(1)).alias("n_centers"), F.count_if(text("center_status") == "active").alias("n_active"),
        F.sum(F.when(staff.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), staff.try_cast("double"))).alias("employees"))
