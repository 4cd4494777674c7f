"""Jobs over the raw worksheet exports of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..sources import sheets
from .sqltext import (
    CLEAN_ROWS_CTES, NORMALIZED_HEADERS_SQL, TOKENS_SQL, columns_sql, export_validation_sql,
)
from .sync_jobs import exports_of


def sheet_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, headers, exports = exports_of(spark, data_dir)
    return sheets.clean_exports(rows, headers, exports).select("export_id", "row_no", "worksheet", "record")


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that survive the blank-row rule (some cell is not missing)."""
    rows, _, _ = exports_of(spark, data_dir)
    return rows.where(~sheets.blank_row(F.col("cells")))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, headers, exports = exports_of(spark, data_dir)
    return sheets.normalized_headers(headers, exports)


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every export before anything is loaded; rejected
    exports are written to a quarantine table with their reason."""
    from ..sources.store import stored
    from ..session import work_root
    from ..sources.store import write_table
    rows, headers, exports = exports_of(spark, data_dir)
    checks = stored(sheets.validate_exports(rows, headers, exports))
    write_table(checks.where(~F.col("accepted")), f"{work_root(spark, 'quarantine')}/rejected_exports")
    return checks


def blank_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = exports_of(spark, data_dir)
    return sheets.blank_rows(rows)


def absent_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, headers, exports = exports_of(spark, data_dir)
    return sheets.absent_columns(headers, exports)


def missing_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, headers, exports = exports_of(spark, data_dir)
    return sheets.missing_token_counts(rows, headers, exports)


def export_arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, headers, exports = exports_of(spark, data_dir)
    return sheets.arrival_anomalies(rows, headers, exports)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations of the keyed entities in the stored main tables
    and in every export of their worksheets."""
    from ..entities import ENTITIES
    from ..operators.quality import key_violations
    from ..sources.tables import read_main
    rows, headers, exports = exports_of(spark, data_dir)
    keyed = [s for s in ENTITIES.values() if s.primary_key]
    out = None
    for s in keyed:
        main = read_main(spark, data_dir, s).select(
            F.lit(s.main_table).alias("source"), F.col(s.primary_key).alias("key_value"))
        out = main if out is None else out.unionByName(main)
    clean = sheets.clean_exports(rows, headers, exports.where(F.col("worksheet").isin([s.name for s in keyed])))
    from ..functions.payload import by_entity
    key = by_entity(F.col("worksheet"), keyed, lambda s: F.col("record")[s.primary_key])
    out = out.unionByName(clean.select(
        F.concat(F.lit("export:"), F.col("export_id").cast("string")).alias("source"), key.alias("key_value")))
    return key_violations(out, ["source"], "key_value")


# ---- reference SQL (DuckDB, tables registered under their names) -------------------------

BLANK_ROW_QUARANTINE_SQL = f"""
SELECT export_id, row_no, CAST(len(cells) AS INTEGER) AS n_cells FROM sheet_rows
WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c NOT IN {TOKENS_SQL})) = 0"""


NORMALIZE_HEADERS_SQL = f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), cols AS ({columns_sql()})
SELECT export_id, col_no, header, column_name,
       EXISTS (SELECT 1 FROM cols c WHERE c.worksheet = n.worksheet AND c.column_name = n.column_name) AS known,
       count(*) OVER (PARTITION BY export_id, column_name) > 1 AS collides
FROM n"""

ABSENT_COLUMNS_REPORT_SQL = f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), cols AS ({columns_sql()})
SELECT e.export_id, c.column_name FROM sheet_exports e JOIN cols c ON c.worksheet = e.worksheet
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.export_id = e.export_id AND n.column_name = c.column_name)"""

MISSING_TOKEN_COUNTS_SQL = f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), cols AS ({columns_sql()}),
cells AS (SELECT export_id, unnest(cells) AS token, generate_subscripts(cells, 1) AS col_no FROM sheet_rows)
SELECT n.worksheet, n.column_name, c.token, count(*) AS n_cells
FROM cells c JOIN n ON n.export_id = c.export_id AND n.col_no = c.col_no
WHERE c.token IN {TOKENS_SQL}
  AND EXISTS (SELECT 1 FROM cols k WHERE k.worksheet = n.worksheet AND k.column_name = n.column_name)
GROUP BY n.worksheet, n.column_name, c.token"""


SHEET_CLEAN_EXPORT_SQL = f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), {CLEAN_ROWS_CTES}
SELECT export_id, row_no, worksheet, map(list(column_name ORDER BY i), list(value ORDER BY i)) AS record
FROM slots GROUP BY export_id, row_no, worksheet"""

EXPORT_VALIDATION_SQL = export_validation_sql()

PRIMARY_KEY_CHECK_SQL = f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), {CLEAN_ROWS_CTES},
src AS (SELECT 'accounts_main' AS source, uuid AS key_value FROM accounts_main
        UNION ALL SELECT 'centers_main', cn_unique_key FROM centers_main
        UNION ALL SELECT 'export:' || CAST(export_id AS VARCHAR), value FROM slots
        WHERE (worksheet = 'accounts' AND column_name = 'uuid')
           OR (worksheet = 'centers' AND column_name = 'cn_unique_key'))
SELECT source, key_value, count(*) AS n_rows FROM src GROUP BY source, key_value
HAVING count(*) > 1 OR key_value IS NULL"""
