"""Profiles of archived snapshots and of the sequence of stored states.

The *states* of an entity, in time order, are its snapshots followed by its
main table. State numbers and times come from a per-snapshot table that is as
small as the number of runs; everything per row is a grouping or a window over
one record's states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .history import snapshot_times
from ..sources.store import stored

_NAN = "nan"


def canonical(data: F.Column | str = "data") -> F.Column:
    """A payload as a key-sorted array of entries: comparable and groupable,
    null values kept (maps themselves support neither)."""
    d = F.col(data) if isinstance(data, str) else data
    return F.sort_array(F.map_entries(d))


def snapshot_row_counts(history: DataFrame) -> DataFrame:
    g = history.groupBy("entity", "snapshot_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("uuid").alias("n_distinct_uuid"),
        F.count(F.when(F.col("uuid").isNull() | (F.col("uuid") == _NAN), 1)).alias("n_missing_uuid"))
    fields = (history.select("entity", "snapshot_at", F.explode(F.map_keys("data")).alias("k"))
              .distinct().groupBy("entity", "snapshot_at").agg(F.count(F.lit(1)).alias("n_fields")))
    return g.join(fields, ["entity", "snapshot_at"], "left").select(
        "entity", "snapshot_at", "n_rows", "n_distinct_uuid", "n_missing_uuid",
        F.coalesce("n_fields", F.lit(0)).cast("bigint").alias("n_fields"))


def approx_distinct_uuids(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    return history.groupBy("entity", "snapshot_at").agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("approx_distinct"))


def nan_token_audit(history: DataFrame) -> DataFrame:
    cells = history.select("entity", "snapshot_at", F.explode("data").alias("field_name", "value"))
    return cells.groupBy("entity", "snapshot_at", "field_name").agg(
        F.count(F.when(F.col("value") == _NAN, 1)).alias("n_nan"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.lit(1)).alias("n_entries"))


def redundant_snapshots(history: DataFrame) -> DataFrame:
    """Snapshots whose bag of ``(uuid, data)`` rows equals the previous
    snapshot's. A per-snapshot fingerprint (row count and a sum of row hashes)
    screens candidates; only candidate pairs are compared row by row."""
    rows = history.select("entity", "snapshot_at", "uuid", canonical().alias("_row"))
    h = F.xxhash64(F.col("uuid"), F.col("_row")).cast("decimal(38,0)")
    fp = rows.groupBy("entity", "snapshot_at").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h).alias("_fp"))
    times = snapshot_times(history).select("entity", "snapshot_at", "prev_at")
    fp_t = fp.join(times, ["entity", "snapshot_at"])
    prev = fp.select("entity", F.col("snapshot_at").alias("prev_at"),
                     F.col("n_rows").alias("_pn"), F.col("_fp").alias("_pfp"))
    cand = (fp_t.join(prev, ["entity", "prev_at"])
            .where((F.col("n_rows") == F.col("_pn")) & (F.col("_fp") == F.col("_pfp")))
            .select("entity", "snapshot_at", "prev_at", "n_rows"))
    # Exact check: compare row multiplicities of each candidate with its predecessor.
    bag = rows.groupBy("entity", "snapshot_at", "uuid", "_row").agg(F.count(F.lit(1)).alias("_n"))
    cur = bag.join(cand.select("entity", "snapshot_at", "prev_at"), ["entity", "snapshot_at"], "inner")
    old = bag.join(cand.select("entity", F.col("prev_at").alias("snapshot_at"),
                               F.col("snapshot_at").alias("_for")), ["entity", "snapshot_at"], "inner")
    old = old.select(F.col("entity").alias("_oe"), F.col("_for").alias("_os"), F.col("uuid").alias("_ou"),
                     F.col("_row").alias("_orow"), F.col("_n").alias("_on"))
    cmp = cur.join(old, (F.col("entity") == F.col("_oe")) & (F.col("snapshot_at") == F.col("_os"))
                   & F.col("uuid").eqNullSafe(F.col("_ou")) & (F.col("_row") == F.col("_orow"))
                   & (F.col("_n") == F.col("_on")), "full_outer")
    bad = cmp.where(F.col("_n").isNull() | F.col("_on").isNull()).select(
        F.coalesce("entity", "_oe").alias("entity"),
        F.coalesce("snapshot_at", "_os").alias("snapshot_at")).distinct()
    return cand.join(bad, ["entity", "snapshot_at"], "left_anti").select(
        "entity", "snapshot_at", F.col("prev_at").alias("previous_at"), "n_rows")


def schema_drift_report(history: DataFrame, mains: DataFrame, main_columns: dict[str, tuple]) -> DataFrame:
    """Fields added or dropped between consecutive states. A snapshot's fields
    are the union of its rows' keys; main's fields are its table columns
    (``main_columns``: entity name to column names)."""
    rows, states = _numbered_states(history, mains)
    spark = history.sparkSession
    main_idx = states.where(F.col("state_at").isNull()).select("entity", "idx")
    main_cols = spark.createDataFrame(
        [(e, c) for e, cols in main_columns.items() for c in cols], "entity string, field_name string")
    fields = (rows.join(main_idx, ["entity", "idx"], "left_anti")
              .select("entity", "idx", F.explode(F.map_keys("data")).alias("field_name")).distinct()
              .unionByName(main_idx.join(main_cols, "entity").select("entity", "idx", "field_name")))
    later = fields
    earlier = fields.select("entity", (F.col("idx") + 1).alias("idx"), "field_name")
    known = states.select("entity", "idx")
    added = later.where(F.col("idx") > 1).join(earlier, ["entity", "idx", "field_name"], "left_anti") \
        .withColumn("change", F.lit("added"))
    dropped = earlier.join(known, ["entity", "idx"], "left_semi") \
        .join(later, ["entity", "idx", "field_name"], "left_anti").withColumn("change", F.lit("dropped"))
    st = states.select("entity", "idx", "state_at")
    prev = states.select("entity", (F.col("idx") + 1).alias("idx"), F.col("state_at").alias("previous_at"))
    return (added.unionByName(dropped).join(st, ["entity", "idx"]).join(prev, ["entity", "idx"])
            .select("entity", "previous_at", "state_at", "field_name", "change"))


def _numbered_states(history: DataFrame, mains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of every state with its number, and the state table
    ``[entity, idx, state_at, valid_from, valid_to]`` (main has the highest
    number and a null ``state_at``)."""
    w = Window.partitionBy("entity").orderBy("snapshot_at")
    t = stored(snapshot_times(history).withColumn("idx", F.row_number().over(w)))
    states = t.select("entity", "idx", F.col("snapshot_at").alias("state_at"),
                      F.col("prev_at").alias("valid_from"), F.col("snapshot_at").alias("valid_to"))
    last = t.groupBy("entity").agg(F.max("idx").alias("_n"), F.max("snapshot_at").alias("_at"))
    main_state = (mains.select("entity").union(last.select("entity")).distinct().join(last, "entity", "left")
                  .select("entity", (F.coalesce("_n", F.lit(0)) + 1).alias("idx"),
                          F.lit(None).cast("timestamp_ntz").alias("state_at"),
                          F.col("_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    main_state = stored(main_state)
    states = states.unionByName(main_state)
    hist_rows = history.join(t.select("entity", "snapshot_at", "idx"), ["entity", "snapshot_at"]).select(
        "entity", "idx", "uuid", "data")
    main_rows = mains.join(main_state.select("entity", "idx"), "entity").select("entity", "idx", "uuid", "data")
    return hist_rows.unionByName(main_rows), states


def returned_keys(history: DataFrame, mains: DataFrame) -> DataFrame:
    """Keys absent from one or more consecutive states between two states that hold them."""
    rows, states = _numbered_states(history, mains)
    present = (rows.where(F.col("uuid").isNotNull() & (F.col("uuid") != _NAN))
               .select("entity", "uuid", "idx").distinct())
    w = Window.partitionBy("entity", "uuid").orderBy("idx")
    gaps = (present.withColumn("_prev", F.lag("idx").over(w))
            .where(F.col("idx") - F.col("_prev") > 1))
    st = states.select("entity", "idx", "state_at")
    return (gaps.join(st.select("entity", F.col("idx").alias("_prev"), F.col("state_at").alias("last_seen")),
                      ["entity", "_prev"])
            .join(st.select("entity", "idx", F.col("state_at").alias("back_in")), ["entity", "idx"])
            .select("entity", "uuid", "last_seen", "back_in"))


def record_versions(history: DataFrame, mains: DataFrame) -> DataFrame:
    """Slowly changing dimension: runs of consecutive states in which a record
    held the same data, with the interval they were current."""
    rows, states = _numbered_states(history, mains)
    keyed = rows.where(F.col("uuid").isNotNull() & (F.col("uuid") != _NAN))
    per_state = keyed.groupBy("entity", "uuid", "idx").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_state.where(F.col("_n") > 1).select("entity", "uuid").distinct()
    keyed = keyed.join(repeated, ["entity", "uuid"], "left_anti").withColumn("_row", canonical())
    w = Window.partitionBy("entity", "uuid").orderBy("idx")
    starts = (keyed.withColumn("_pi", F.lag("idx").over(w)).withColumn("_pr", F.lag("_row").over(w))
              .withColumn("_start", (F.col("_pi").isNull() | (F.col("idx") != F.col("_pi") + 1)
                                     | ~F.col("_row").eqNullSafe(F.col("_pr"))).cast("int"))
              .withColumn("version_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    st = states.select("entity", "idx", "valid_from", "valid_to")
    runs = starts.join(st, ["entity", "idx"]).groupBy("entity", "uuid", "version_no").agg(
        F.min_by("valid_from", "idx").alias("valid_from"),
        F.max_by("valid_to", "idx").alias("valid_to"),
        F.max_by("data", "idx").alias("data"))
    return runs.select("entity", "uuid", F.col("version_no").cast("int").alias("version_no"),
                       "valid_from", "valid_to", "data")
