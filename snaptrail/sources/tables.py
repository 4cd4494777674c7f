"""Reading the stored tables a job starts from.

A *data folder* holds one Parquet dataset per table, named ``<table>.parquet``:
``main_history`` (all entities, ``[entity, snapshot_at, uuid, data]``), one
``<entity>_main`` per entity and the raw worksheet exports (``sheet_exports``,
``sheet_headers``, ``sheet_rows``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..spec import ENTITY_HISTORY_SCHEMA, EntitySpec


# Fixed schemas of the worksheet export tables.
SHEET_SCHEMAS = {
    "sheet_exports": "export_id bigint, spreadsheet string, worksheet string, exported_at timestamp_ntz, "
                     "file_name string",
    "sheet_headers": "export_id bigint, col_no int, header string",
    "sheet_rows": "export_id bigint, row_no bigint, cells array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder; known tables are read with their fixed schema."""
    reader = spark.read.schema(SHEET_SCHEMAS[name]) if name in SHEET_SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str, entities: Iterable[str] | None = None) -> DataFrame:
    """All archived rows ``[entity, snapshot_at, uuid, data]``, read with the
    fixed history schema (no footer sampling at planning time)."""
    h = spark.read.schema(ENTITY_HISTORY_SCHEMA).parquet(f"{data_dir.rstrip('/')}/main_history.parquet")
    if entities is not None:
        h = h.where(F.col("entity").isin(list(entities)))
    return h


def read_main(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    """A main table with exactly the spec's columns, all text (a column the
    stored table lacks reads as null)."""
    return spark.read.schema(spec.main_schema()).parquet(f"{data_dir.rstrip('/')}/{spec.main_table}.parquet")


def read_mains(spark: SparkSession, data_dir: str, specs: Iterable[EntitySpec] | None = None) -> dict[str, DataFrame]:
    specs = list(ENTITIES.values()) if specs is None else list(specs)
    return {s.name: read_main(spark, data_dir, s) for s in specs}
