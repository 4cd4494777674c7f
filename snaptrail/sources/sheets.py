"""Raw worksheet exports: header cleaning, cell cleaning and validation.

An export is three tables: ``sheet_exports`` (one row per export, its
worksheet and time), ``sheet_headers`` (the raw header row by position) and
``sheet_rows`` (each data row's cells as an array in header order, trailing
empty cells cut off). The header side is metadata-sized; every per-row step is
a projection over ``sheet_rows`` joined to a per-export table of column
positions, so no row is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..functions.payload import by_entity
from ..functions.text import MISSING_TOKENS, clean_cell, is_missing, normalize_header
from ..sources.store import stored
from ..spec import EntitySpec


def _specs(specs: Iterable[EntitySpec] | None) -> list[EntitySpec]:
    return list(ENTITIES.values()) if specs is None else list(specs)


def entity_columns(entity: Column, specs=None) -> Column:
    """The stored column list of the named entity, as an array literal."""
    return by_entity(entity, _specs(specs), lambda s: F.array(*[F.lit(c) for c in s.columns]))


def normalized_headers(headers: DataFrame, exports: DataFrame, specs=None) -> DataFrame:
    """``[export_id, col_no, header, column_name, known, collides]`` for every
    header cell: its cleaned name, whether the worksheet's entity has that
    column, and whether another header of the export gives the same name."""
    from pyspark.sql import Window
    h = headers.join(exports.select("export_id", "worksheet"), "export_id", "left")
    h = h.withColumn("column_name", normalize_header(F.col("header")))
    known = F.coalesce(F.array_contains(entity_columns(F.col("worksheet"), specs), F.col("column_name")),
                       F.lit(False))
    n_same = F.count(F.lit(1)).over(Window.partitionBy("export_id", "column_name"))
    return h.select("export_id", "col_no", "header", "column_name", known.alias("known"),
                    (n_same > 1).alias("collides"))


def added_columns(headers: DataFrame, exports: DataFrame, specs=None) -> dict[str, list[str]]:
    """Columns, by worksheet, that exports have and their entity lacks, in alphabetical order.
    Headers without a name, or with the name of another one, don't count."""
    new = normalized_headers(headers, exports, specs).where(~F.col("known") & ~F.col("collides") & (F.col("column_name") != ""))
    found = new.join(exports.select("export_id", "worksheet"), "export_id").groupBy("worksheet").agg(F.sort_array(F.collect_set("column_name")).alias("names"))
    return {r["worksheet"]: r["names"] for r in found.collect()}


def column_positions(headers: DataFrame, exports: DataFrame, specs=None) -> DataFrame:
    """Per export: the 1-based header position of every entity column
    (0 when the export lacks it), aligned with the entity's column list.
    ``[export_id, worksheet, exported_at, columns, positions]``."""
    # First header position of each name (a colliding export is rejected anyway).
    nh = normalized_headers(headers, exports, specs)
    first = nh.groupBy("export_id", "column_name").agg(F.min("col_no").alias("col_no"))
    per = first.groupBy("export_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "col_no"))).alias("_pos"))
    meta = exports.select("export_id", "worksheet", "exported_at").join(per, "export_id", "left")
    cols = entity_columns(F.col("worksheet"), specs)
    return meta.select(
        "export_id", "worksheet", "exported_at", cols.alias("columns"),
        F.transform(cols, lambda c: F.coalesce(F.try_element_at(F.col("_pos"), c), F.lit(0)))
        .alias("positions"))


def blank_row(cells: Column) -> Column:
    """True when the row is empty or every cell is a missing token."""
    return F.forall(cells, lambda x: is_missing(x))


def clean_exports(rows: DataFrame, headers: DataFrame, exports: DataFrame, *,
                  missing_as: str | None = None, specs=None) -> DataFrame:
    """Every kept export row as a record of its entity's columns:
    ``[export_id, row_no, worksheet, exported_at, record]``. Missing tokens
    become null, blank rows are dropped, columns are matched by cleaned name
    and absent ones are null. ``missing_as`` then spells every null cell (the
    older loader wrote ``"nan"``)."""
    pos = stored(column_positions(headers, exports, specs))
    kept = rows.where(~blank_row(F.col("cells")))
    j = kept.join(pos, "export_id", "inner")
    n = F.size("cells")
    values = F.transform(
        "positions",
        lambda p: F.when((p > 0) & (p <= n), clean_cell(F.element_at("cells", p.cast("int"))))
        .otherwise(F.lit(None).cast("string")))
    if missing_as is not None:
        values = F.transform(values, lambda v: F.coalesce(v, F.lit(missing_as)))
    return j.select("export_id", "row_no", "worksheet", "exported_at",
                    F.map_from_arrays("columns", values).alias("record"))


def blank_rows(rows: DataFrame) -> DataFrame:
    return rows.where(blank_row(F.col("cells"))).select(
        "export_id", "row_no", F.size("cells").cast("int").alias("n_cells"))


def absent_columns(headers: DataFrame, exports: DataFrame, specs=None) -> DataFrame:
    """Entity columns that no header of the export produces."""
    pos = column_positions(headers, exports, specs)
    return pos.select("export_id", F.explode(F.arrays_zip(
        F.col("columns").alias("column_name"), F.col("positions").alias("p"))).alias("z")) \
        .where(F.col("z.p") == 0).select("export_id", F.col("z.column_name").alias("column_name"))


def validate_exports(rows: DataFrame, headers: DataFrame, exports: DataFrame, *,
                     missing_as: str | None = None, specs=None) -> DataFrame:
    """Accept or reject each export before anything is written:
    ``[export_id, worksheet, exported_at, accepted, reason]``. The reason is
    the first of ``unknown_column``, ``duplicate_column``, ``null_key`` and
    ``repeated_key`` (keyed entities only) that applies."""
    specs = _specs(specs)
    nh = normalized_headers(headers, exports, specs)
    hdr = nh.groupBy("export_id").agg(
        F.max((~F.col("known")).cast("int")).alias("_unknown"),
        F.max(F.col("collides").cast("int")).alias("_dup"))
    keyed = [s for s in specs if s.primary_key]
    clean = clean_exports(rows, headers, exports.where(F.col("worksheet").isin([s.name for s in keyed])),
                          missing_as=missing_as, specs=specs)
    key = by_entity(F.col("worksheet"), keyed, lambda s: F.col("record")[s.primary_key]) if keyed else F.lit(None).cast("string")
    per_key = clean.select("export_id", key.alias("_key")).groupBy("export_id", "_key").agg(
        F.count(F.lit(1)).alias("_n"))
    keys = per_key.groupBy("export_id").agg(
        F.max(F.col("_key").isNull().cast("int")).alias("_null"),
        F.max((F.col("_key").isNotNull() & (F.col("_n") > 1)).cast("int")).alias("_rep"))
    v = exports.select("export_id", "worksheet", "exported_at").join(hdr, "export_id", "left") \
        .join(keys, "export_id", "left")
    reason = (F.when(F.col("_unknown") == 1, F.lit("unknown_column"))
              .when(F.col("_dup") == 1, F.lit("duplicate_column"))
              .when(F.col("_null") == 1, F.lit("null_key"))
              .when(F.col("_rep") == 1, F.lit("repeated_key")))
    return v.select("export_id", "worksheet", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def missing_token_counts(rows: DataFrame, headers: DataFrame, exports: DataFrame, specs=None) -> DataFrame:
    """Raw cell texts that cleaning turns into null, per worksheet and column.
    Cells are filtered to tokens before they meet the (small) header table."""
    cells = rows.select("export_id", F.posexplode("cells").alias("_i", "token")) \
        .where(F.col("token").isin(list(MISSING_TOKENS)))
    nh = stored(normalized_headers(headers, exports, specs).where("known").select(
        "export_id", (F.col("col_no") - 1).alias("_i"), "column_name"))
    ws = stored(exports.select("export_id", "worksheet"))
    return (cells.join(nh, ["export_id", "_i"]).join(ws, "export_id")
            .groupBy("worksheet", "column_name", "token").agg(F.count(F.lit(1)).alias("n_cells")))


def arrival_anomalies(rows: DataFrame, headers: DataFrame, exports: DataFrame) -> DataFrame:
    """Exports that arrived late (a smaller id of the worksheet has a later
    time) or were delivered twice (a smaller id with the same worksheet, time,
    headers and bag of rows). ``[export_id, kind, worksheet, earlier_id]``."""
    e = exports.select("export_id", "worksheet", "exported_at")
    o = e.select(F.col("export_id").alias("_oid"), F.col("worksheet").alias("_ows"),
                 F.col("exported_at").alias("_oat"))
    late = (e.join(o, (F.col("worksheet") == F.col("_ows")) & (F.col("_oid") < F.col("export_id"))
                   & (F.col("_oat") > F.col("exported_at")))
            .groupBy("export_id", "worksheet").agg(F.min("_oid").alias("earlier_id"))
            .withColumn("kind", F.lit("late")))
    hdr = headers.groupBy("export_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "header"))).alias("_h"))
    fp = rows.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("cells").cast("decimal(38,0)")).alias("_fp"))
    sig = e.join(hdr, "export_id", "left").join(fp, "export_id", "left")
    osig = sig.select(*[F.col(c).alias("_o" + c) for c in sig.columns])
    cand = sig.join(osig, (F.col("worksheet") == F.col("_oworksheet"))
                    & (F.col("exported_at") == F.col("_oexported_at"))
                    & (F.col("_oexport_id") < F.col("export_id"))
                    & F.col("_h").eqNullSafe(F.col("_o_h")) & F.col("_n").eqNullSafe(F.col("_o_n"))
                    & F.col("_fp").eqNullSafe(F.col("_o_fp")))
    pairs = cand.select("export_id", "worksheet", F.col("_oexport_id").alias("earlier_id"))
    # Exact bag comparison of the candidate pairs' rows.
    bag = rows.groupBy("export_id", "cells").agg(F.count(F.lit(1)).alias("_c"))
    a = bag.join(pairs.select("export_id", "earlier_id"), "export_id")
    b = bag.select(F.col("export_id").alias("earlier_id"), F.col("cells").alias("_bcells"),
                   F.col("_c").alias("_bc")).join(pairs.select("export_id", "earlier_id"), "earlier_id")
    b = b.select(F.col("export_id").alias("_bid"), F.col("earlier_id").alias("_bear"), "_bcells", "_bc")
    cmp = a.join(b, (F.col("export_id") == F.col("_bid")) & (F.col("earlier_id") == F.col("_bear"))
                 & (F.col("cells") == F.col("_bcells")) & (F.col("_c") == F.col("_bc")), "full_outer")
    bad = cmp.where(F.col("_c").isNull() | F.col("_bc").isNull()).select(
        F.coalesce("export_id", "_bid").alias("export_id"),
        F.coalesce("earlier_id", "_bear").alias("earlier_id")).distinct()
    redelivery = (pairs.join(bad, ["export_id", "earlier_id"], "left_anti")
                  .groupBy("export_id", "worksheet").agg(F.min("earlier_id").alias("earlier_id"))
                  .withColumn("kind", F.lit("redelivery")))
    return late.unionByName(redelivery).select("export_id", "kind", "worksheet", "earlier_id")
