"""Worksheet exports delivered as CSV files (RFC 4180, header row first).

Spark's CSV reader applies one schema to all files, while every export has its own
header. So lines are read as text, from many tasks for a large file, and put together
to records: a record goes on as long as an odd number of quotes has been seen. Cells
stay text exactly as written; an empty field is ``''``. A file whose rows do not all
have the header's number of fields is rejected with an error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The id in a folder "export_id=7" or at the end of a file name such as "accounts_7.csv".
_EXPORT_ID = r"(?:export_id=|_)(\d+)(?:/[^/]*|\.csv)$"
# A field with the comma before it, quoted or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _cells(record: F.Column) -> F.Column:
    """The fields of a record; null if it is malformed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.length(F.array_join(fields, ",")) == F.length(record), plain)


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every CSV export under ``path`` (a folder or glob):
    ``[export_id, row_index, header, cells]``, ``row_index`` from 1 after the
    header line."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"), "value")
    order = Window.partitionBy("file").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    open_before = F.coalesce(F.sum(quotes).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    starts = lines.withColumn("starts", F.when(open_before == 0, 1).otherwise(0))
    records = starts.withColumn("record", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("lines"))
    text = F.regexp_replace(F.array_join("lines.value", "\n"), r"\r\z", "")
    rows = records.select("file", (F.col("record") - 1).alias("row_index"), _cells(text).alias("cells"))
    header = F.max(F.when(F.col("row_index") == 0, F.col("cells"))).over(Window.partitionBy("file")).alias("header")
    export_id = F.regexp_extract("file", _EXPORT_ID, 1)
    fault = F.when(export_id == "", F.concat(F.lit("cannot tell the export id of "), "file")) \
        .when(F.col("cells").isNull() | (F.size("cells") != F.size("header")), F.concat("file", F.lit(": row "), "row_index", F.lit(" does not have the header's fields")))
    return rows.select("file", "row_index", header, "cells").where("row_index > 0").select(
        F.when(fault.isNotNull(), F.raise_error(fault).cast("bigint")).otherwise(export_id.try_cast("bigint")).alias("export_id"), "row_index", "header", "cells")
