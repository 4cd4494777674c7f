"""Builders for reference SQL (DuckDB dialect) that states what a job returns
with plain per-column comparisons, independent of the map-based Spark plan.
Tables are referenced by their names (``main_history``, ``<entity>_main``)."""

from __future__ import annotations

from ..entities import ENTITIES
from ..functions.text import MISSING_TOKENS
from ..spec import EntitySpec


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def column_case(spec: EntitySpec, key: str, row: str) -> str:
    """The current row's value of field ``key``: one branch per table column."""
    whens = " ".join(f"WHEN {_q(c)} THEN {row}.{c}" for c in spec.columns)
    return f"(CASE {key} {whens} ELSE NULL END)"


def detect_changes_sql(run_ts: str, specs=None) -> str:
    specs = list(ENTITIES.values()) if specs is None else specs
    ts = f"CAST({_q(run_ts)} AS TIMESTAMP)"
    parts = []
    for s in specs:
        e = _q(s.name)
        ctx_n = "[" + ", ".join(f"n.{c}" for c in s.context) + "]"
        ctx_b = "[" + ", ".join(f"b.data[{_q(c)}]" for c in s.context) + "]"
        newv = column_case(s, "k", "n")
        parts.append(f"""
SELECT {e} AS entity, n.uuid, {ctx_n} AS context, k AS field_name, b.data[k] AS old_value,
       {newv} AS new_value, {ts} AS changed_at
FROM {s.main_table} n JOIN base b ON b.entity = {e} AND b.uuid = n.uuid,
     unnest(map_keys(b.data)) AS t(k)
WHERE b.data[k] IS DISTINCT FROM {newv}""")
        parts.append(f"""
SELECT {e}, n.uuid, {ctx_n}, {_q(s.new_tag)}, NULL, n.{s.label}, {ts}
FROM {s.main_table} n
WHERE n.uuid IS NULL OR NOT EXISTS (
  SELECT 1 FROM main_history h WHERE h.entity = {e} AND h.uuid = n.uuid)""")
        parts.append(f"""
SELECT {e}, b.uuid, {ctx_b}, {_q(s.deleted_tag)}, b.data[{_q(s.label)}], NULL, {ts}
FROM base b
WHERE b.entity = {e} AND (b.uuid IS NULL OR NOT EXISTS (
  SELECT 1 FROM {s.main_table} n WHERE n.uuid = b.uuid))""")
    return ("WITH latest AS (SELECT entity, max(snapshot_at) AS s FROM main_history GROUP BY entity),\n"
            "base AS (SELECT h.entity, h.uuid, h.data FROM main_history h JOIN latest l\n"
            "         ON h.entity = l.entity AND h.snapshot_at = l.s)\n"
            + "\nUNION ALL".join(parts))


def mains_as_maps_sql(specs=None) -> str:
    """Every main table as ``(entity, uuid, data)`` rows (DuckDB)."""
    specs = list(ENTITIES.values()) if specs is None else specs
    parts = []
    for s in specs:
        keys = ", ".join(_q(c) for c in s.columns)
        vals = ", ".join(f"CAST({c} AS VARCHAR)" for c in s.columns)
        parts.append(f"SELECT {_q(s.name)} AS entity, uuid, map([{keys}], [{vals}]) AS data FROM {s.main_table}")
    return "\nUNION ALL ".join(parts)


def entity_case(fn, specs=None) -> str:
    specs = list(ENTITIES.values()) if specs is None else specs
    return "(CASE entity " + " ".join(f"WHEN {_q(s.name)} THEN {fn(s)}" for s in specs) + " END)"


def replay_log_sql(fields: str = "old") -> str:
    """Each snapshot against the next one (or main), as a query over maps."""
    def ctx(d):
        return entity_case(lambda s: "[" + ", ".join(f"{d}[{_q(c)}]" for c in s.context) + "]")

    def label(d):
        return entity_case(lambda s: f"{d}[{_q(s.label)}]")

    new_tag = entity_case(lambda s: _q(s.new_tag))
    del_tag = entity_case(lambda s: _q(s.deleted_tag))
    keys = "map_keys(b.data)" if fields == "old" else "list_distinct(list_concat(map_keys(b.data), map_keys(c.data)))"
    return f"""
WITH mains AS ({mains_as_maps_sql()}),
t AS (SELECT entity, snapshot_at, lead(snapshot_at) OVER (PARTITION BY entity ORDER BY snapshot_at) AS next_at
      FROM (SELECT DISTINCT entity, snapshot_at FROM main_history)),
base AS (SELECT entity, snapshot_at AS changed_at, uuid, data FROM main_history),
cur AS (SELECT h.entity, t.snapshot_at AS changed_at, h.uuid, h.data
        FROM main_history h JOIN t ON h.entity = t.entity AND h.snapshot_at = t.next_at
        UNION ALL
        SELECT m.entity, t.snapshot_at, m.uuid, m.data FROM mains m JOIN t ON m.entity = t.entity AND t.next_at IS NULL),
changed AS (
  SELECT c.entity, c.uuid, {ctx('c.data').replace('CASE entity', 'CASE c.entity')} AS context, k AS field_name,
         b.data[k] AS old_value, c.data[k] AS new_value, c.changed_at
  FROM base b JOIN cur c ON b.entity = c.entity AND b.changed_at = c.changed_at AND b.uuid = c.uuid
       AND b.uuid <> 'nan', unnest({keys}) AS u(k)
  WHERE b.data[k] IS DISTINCT FROM c.data[k]),
fresh AS (
  SELECT entity, uuid, {ctx('data')} AS context, {new_tag} AS field_name, CAST(NULL AS VARCHAR) AS old_value,
         {label('data')} AS new_value, changed_at
  FROM cur c
  WHERE uuid IS NULL OR uuid = 'nan' OR NOT EXISTS (
    SELECT 1 FROM main_history h WHERE h.entity = c.entity AND h.uuid = c.uuid AND h.snapshot_at <= c.changed_at)),
gone AS (
  SELECT entity, uuid, {ctx('data')} AS context, {del_tag} AS field_name, {label('data')} AS old_value,
         CAST(NULL AS VARCHAR) AS new_value, changed_at
  FROM base b
  WHERE uuid IS NULL OR uuid = 'nan' OR NOT EXISTS (
    SELECT 1 FROM cur c WHERE c.entity = b.entity AND c.changed_at = b.changed_at AND c.uuid = b.uuid))
SELECT * FROM changed UNION ALL SELECT * FROM fresh UNION ALL SELECT * FROM gone"""


ALL_TAGS_SQL = "(" + ", ".join(_q(t) for s in ENTITIES.values() for t in s.tags) + ")"
NEW_TAGS_SQL = "(" + ", ".join(_q(s.new_tag) for s in ENTITIES.values()) + ")"
DELETED_TAGS_SQL = "(" + ", ".join(_q(s.deleted_tag) for s in ENTITIES.values()) + ")"


def over_replay(select: str) -> str:
    """A query over the replayed log, named ``log``."""
    return f"WITH log AS ({replay_log_sql()})\n{select}"


# ---- worksheet export fragments -------------------------------------------------------

TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"

def columns_sql() -> str:
    rows = ", ".join(f"('{s.name}', '{c}')" for s in ENTITIES.values() for c in s.columns)
    return f"SELECT * FROM (VALUES {rows}) v(worksheet, column_name)"


NORMALIZED_HEADERS_SQL = f"""
SELECT h.export_id, h.col_no, h.header, e.worksheet,
       regexp_replace(replace(replace(lower(regexp_replace(coalesce(h.header, ''), '^\\s+|\\s+$', '', 'g')),
                                      chr(10), ' '), ' ', '_'), '[^\\p{{L}}\\p{{N}}_]', '', 'g') AS column_name
FROM sheet_headers h LEFT JOIN sheet_exports e ON h.export_id = e.export_id"""

def entity_columns_list_sql() -> str:
    """worksheet -> its column list, as a VALUES table."""
    rows = ", ".join(f"('{s.name}', [" + ", ".join(f"'{c}'" for c in s.columns) + "])" for s in ENTITIES.values())
    return f"SELECT * FROM (VALUES {rows}) v(worksheet, columns)"


CLEAN_ROWS_CTES = f"""
firstpos AS (SELECT export_id, column_name, min(col_no) AS col_no FROM n GROUP BY export_id, column_name),
ec AS ({entity_columns_list_sql()}),
kept AS (SELECT r.export_id, r.row_no, r.cells FROM sheet_rows r
         WHERE len(list_filter(r.cells, lambda c: c IS NOT NULL AND c NOT IN {TOKENS_SQL})) > 0),
slots AS (SELECT k.export_id, k.row_no, e.worksheet, u.column_name, u.i,
                 CASE WHEN f.col_no IS NOT NULL AND f.col_no <= len(k.cells)
                       AND k.cells[f.col_no] NOT IN {TOKENS_SQL} THEN k.cells[f.col_no] END AS value
          FROM kept k JOIN sheet_exports e ON e.export_id = k.export_id
          JOIN ec ON ec.worksheet = e.worksheet
          CROSS JOIN unnest(ec.columns) WITH ORDINALITY AS u(column_name, i)
          LEFT JOIN firstpos f ON f.export_id = k.export_id AND f.column_name = u.column_name)"""


def export_validation_sql() -> str:
    """Each export accepted or rejected with its reason (DuckDB)."""
    return f"""
WITH n AS ({NORMALIZED_HEADERS_SQL}), cols AS ({columns_sql()}), {CLEAN_ROWS_CTES},
hdr AS (SELECT export_id,
               bool_or(NOT EXISTS (SELECT 1 FROM cols c WHERE c.worksheet = n.worksheet
                                   AND c.column_name = n.column_name)) AS unknown,
               count(*) > count(DISTINCT column_name) AS dup
        FROM n GROUP BY export_id),
keys AS (SELECT export_id, value AS k FROM slots
         WHERE (worksheet = 'accounts' AND column_name = 'uuid')
            OR (worksheet = 'centers' AND column_name = 'cn_unique_key')),
kk AS (SELECT export_id, bool_or(k IS NULL) AS null_key,
              count(k) > count(DISTINCT k) AS rep FROM keys GROUP BY export_id),
r AS (SELECT e.export_id, e.worksheet, e.exported_at,
             CASE WHEN h.unknown THEN 'unknown_column' WHEN h.dup THEN 'duplicate_column'
                  WHEN kk.null_key THEN 'null_key' WHEN kk.rep THEN 'repeated_key' END AS reason
      FROM sheet_exports e LEFT JOIN hdr h ON h.export_id = e.export_id
      LEFT JOIN kk ON kk.export_id = e.export_id)
SELECT export_id, worksheet, exported_at, reason IS NULL AS accepted, reason FROM r"""

