"""Jobs over the stored history and main tables of all six entities.

Each job takes ``(spark, data_dir)`` plus keyword parameters, reads the tables
of ``data_dir`` and returns a DataFrame. Jobs whose purpose is to maintain a
stored table write it under the session's shared checkpoint folder and return
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..entities import ENTITIES
from ..operators import archive, audit, cells, history as H, profiles, snapshots as S
from ..operators.changes import KINDS
from ..session import work_root
from ..sources.store import read_back, write_table
from ..sources.tables import read_history, read_mains
from .sqltext import (
    ALL_TAGS_SQL, DELETED_TAGS_SQL, NEW_TAGS_SQL, detect_changes_sql, entity_case, mains_as_maps_sql,
    over_replay,
    replay_log_sql,
)

DEFAULT_RUN_TS = "2025-04-01 00:00:00"

# Reference SQL (DuckDB) for detect_changes at its default run time: per-column
# comparisons of each main table against its latest snapshot.
DETECT_CHANGES_SQL = detect_changes_sql(DEFAULT_RUN_TS)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All history rows and all main tables as ``[entity, uuid, data]``."""
    return read_history(spark, data_dir), H.mains_as_states(read_mains(spark, data_dir))


def detect_changes(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """How each entity's current main differs from its latest snapshot."""
    hist, cur = load(spark, data_dir)
    return H.detect_changes(hist, cur, run_ts)


def cell_value_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each current cell has held its value, and what stood there before."""
    return cells.cell_value_since(*load(spark, data_dir))


def center_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers and their employees by country, over all archived states up to today."""
    return cells.headcount_by_country(*load(spark, data_dir))


def center_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a profile of each center: industry, functions, services, software and contacts."""
    found = profiles.center_profiles(read_mains(spark, data_dir))
    path = work_root(spark, "center-profiles")
    write_table(found, path)
    return read_back(spark, path, found)


def software_adoption_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each center has used each software."""
    return profiles.software_periods(*load(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as differences between snapshots, with the list of snapshot times,
    and make sure that every snapshot can be rebuilt from the two."""
    history = read_history(spark, data_dir)
    root = work_root(spark, "compact-history")
    differences, times = archive.compact(history), history.select("entity", "snapshot_at").distinct()
    write_table(differences, f"{root}/differences", partition_by=("entity",), gather=False)
    write_table(times, f"{root}/times")
    written = read_back(spark, f"{root}/differences", differences)
    wrong = archive.unlike(history, archive.rebuild(written, read_back(spark, f"{root}/times", times))).first()
    if wrong:
        raise ValueError(f"the snapshot of {wrong['entity']} at {wrong['snapshot_at']} cannot be rebuilt")
    return written


def cell_changes(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Only the changed-cell rows of :func:`detect_changes`."""
    hist, cur = load(spark, data_dir)
    return H.detect_changes(hist, cur, run_ts, kinds=("changed",))


def new_rows(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Only the new-row events of :func:`detect_changes` (uuid never archived)."""
    hist, cur = load(spark, data_dir)
    return H.detect_changes(hist, cur, run_ts, kinds=("new",))


def deleted_rows(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Only the deleted-row events of :func:`detect_changes`."""
    hist, cur = load(spark, data_dir)
    return H.detect_changes(hist, cur, run_ts, kinds=("deleted",))


def match_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current main rows paired with their versions in the latest snapshot."""
    hist, cur = load(spark, data_dir)
    return H.match_on_key(H.latest_snapshot(hist), cur)


def never_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current main rows whose uuid was never archived."""
    hist, cur = load(spark, data_dir)
    return H.never_seen_keys(cur, hist)


def vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest snapshot whose uuid is gone from the current main table."""
    hist, cur = load(spark, data_dir)
    return H.vanished_keys(H.latest_snapshot(hist), cur)


def snapshot_rows(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    mains = read_mains(spark, data_dir)
    out = None
    for spec in ENTITIES.values():
        part = H.snapshot_rows(mains[spec.name], spec, run_ts)
        out = part if out is None else out.unionByName(part)
    return out


def latest_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_snapshot_time(read_history(spark, data_dir))


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_row_counts(read_history(spark, data_dir))


def explode_history_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.explode_payload(read_history(spark, data_dir))


def replay_log(spark: SparkSession, data_dir: str, fields: str = "old", kinds=KINDS) -> DataFrame:
    hist, cur = load(spark, data_dir)
    return H.history_replay_log(hist, cur, fields=fields, kinds=kinds)


def history_replay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every entity's change log from its snapshots and current main,
    written partitioned by entity and run time."""
    log = replay_log(spark, data_dir)
    path = work_root(spark, "replay-log")
    write_table(log, path, partition_by=("entity", "changed_at"))
    return read_back(spark, path, log)


def history_replay_log_union_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_log(spark, data_dir, fields="union")


def new_rows_latest_snapshot(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    hist, cur = load(spark, data_dir)
    return H.new_rows_latest_snapshot(hist, cur, run_ts)


def state_as_of(spark: SparkSession, data_dir: str, ts: str = "2025-02-15 00:00:00") -> DataFrame:
    hist, cur = load(spark, data_dir)
    return H.state_as_of(hist, cur, ts)


def state_diff_between_times(spark: SparkSession, data_dir: str, t1: str = "2025-02-01 00:00:00",
                             t2: str = "2025-03-20 00:00:00") -> DataFrame:
    hist, cur = load(spark, data_dir)
    return H.state_diff_between_times(hist, cur, t1, t2)


def seen_keys_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived key with first and last sighting, written as a table."""
    seen = H.seen_keys_table(read_history(spark, data_dir))
    path = work_root(spark, "seen-keys")
    write_table(seen, path, partition_by=("entity",))
    return read_back(spark, path, seen)


def history_retention_prune(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-01 00:00:00") -> DataFrame:
    """History rewritten without snapshots older than the cutoff."""
    kept = H.prune_history(read_history(spark, data_dir), cutoff)
    path = work_root(spark, "history-pruned")
    write_table(kept, path, partition_by=("entity", "snapshot_at"))
    return read_back(spark, path, kept)


def legacy_nan_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rewritten with the legacy text ``nan`` as null, partitioned by
    entity and snapshot like the stored history."""
    clean = H.clean_legacy_nan(read_history(spark, data_dir))
    path = work_root(spark, "history-clean")
    write_table(clean, path, partition_by=("entity", "snapshot_at"))
    return read_back(spark, path, clean)


def nan_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nan_token_audit(read_history(spark, data_dir))


def approx_distinct_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_uuids(read_history(spark, data_dir))


def redundant_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.redundant_snapshots(read_history(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, cur = load(spark, data_dir)
    return S.schema_drift_report(hist, cur, {s.name: s.columns for s in ENTITIES.values()})


def returned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, cur = load(spark, data_dir)
    return S.returned_keys(hist, cur)


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's distinct versions with validity intervals, written as a table."""
    hist, cur = load(spark, data_dir)
    versions = S.record_versions(hist, cur)
    path = work_root(spark, "record-versions")
    write_table(versions, path, partition_by=("entity",))
    return read_back(spark, path, versions)


# ---- analytics over the replayed change log -------------------------------------------

def change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.change_timeline(replay_log(spark, data_dir))


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.field_change_frequency(replay_log(spark, data_dir))


def change_summary_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.change_summary_per_run(replay_log(spark, data_dir))


def top_edited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.top_edited_records(replay_log(spark, data_dir), k=10)


def cosmetic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cosmetic_changes(replay_log(spark, data_dir))


def flip_flop_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.flip_flop_cells(replay_log(spark, data_dir))


def account_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.account_change_activity(replay_log(spark, data_dir))


def changed_records_feed(spark: SparkSession, data_dir: str, since: str = "2025-03-01 00:00:00") -> DataFrame:
    hist, cur = load(spark, data_dir)
    return audit.changed_records_feed(H.history_replay_log(hist, cur), cur, since)


def rekey_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rekey_candidates(replay_log(spark, data_dir, kinds=("new", "deleted")))


def approx_changes_per_record_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_changes_per_record_quantiles(replay_log(spark, data_dir))


# ---- reference SQL (DuckDB, tables registered under their names) -------------------------

HISTORY_REPLAY_LOG_SQL = replay_log_sql("old")
HISTORY_REPLAY_LOG_UNION_FIELDS_SQL = replay_log_sql("union")

LATEST_SNAPSHOT_TIME_SQL = "SELECT entity, max(snapshot_at) AS snapshot_at FROM main_history GROUP BY entity"

SNAPSHOT_ROW_COUNTS_SQL = """
SELECT s.entity, s.snapshot_at, s.n_rows, s.n_distinct_uuid, s.n_missing_uuid, coalesce(f.n_fields, 0) AS n_fields
FROM (SELECT entity, snapshot_at, count(*) AS n_rows, count(DISTINCT uuid) AS n_distinct_uuid,
             count(*) FILTER (WHERE uuid IS NULL OR uuid = 'nan') AS n_missing_uuid
      FROM main_history GROUP BY entity, snapshot_at) s
LEFT JOIN (SELECT entity, snapshot_at, count(DISTINCT k) AS n_fields
           FROM main_history, unnest(map_keys(data)) AS u(k) GROUP BY entity, snapshot_at) f
  ON s.entity = f.entity AND s.snapshot_at = f.snapshot_at"""

EXPLODE_HISTORY_PAYLOAD_SQL = """
SELECT entity, snapshot_at, uuid, unnest(map_keys(data)) AS field_name, unnest(map_values(data)) AS value
FROM main_history"""

NAN_TOKEN_AUDIT_SQL = """
SELECT entity, snapshot_at, field_name, count(*) FILTER (WHERE value = 'nan') AS n_nan,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) AS n_entries
FROM (""" + EXPLODE_HISTORY_PAYLOAD_SQL + """) GROUP BY entity, snapshot_at, field_name"""

SEEN_KEYS_TABLE_SQL = """
SELECT entity, uuid, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
       count(DISTINCT snapshot_at) AS n_snapshots
FROM main_history WHERE uuid IS NOT NULL GROUP BY entity, uuid"""

HISTORY_RETENTION_PRUNE_SQL = """
SELECT entity, snapshot_at, uuid, data FROM main_history
WHERE snapshot_at >= TIMESTAMP '2025-03-01 00:00:00'"""

LEGACY_NAN_CLEANUP_SQL = """
SELECT entity, snapshot_at, CASE WHEN uuid = 'nan' THEN NULL ELSE uuid END AS uuid,
       map(map_keys(data), list_transform(map_values(data),
           lambda v: CASE WHEN v = 'nan' THEN NULL ELSE v END)) AS data
FROM main_history"""

SNAPSHOT_ROWS_SQL = f"""
SELECT entity, TIMESTAMP '{DEFAULT_RUN_TS}' AS snapshot_at, uuid, data FROM ({mains_as_maps_sql()})"""

STATE_AS_OF_SQL = f"""
WITH mains AS ({mains_as_maps_sql()}),
pick AS (SELECT entity, min(snapshot_at) AS as_of FROM main_history
         WHERE snapshot_at > TIMESTAMP '2025-02-15 00:00:00' GROUP BY entity)
SELECT h.entity, p.as_of, h.uuid, h.data FROM main_history h JOIN pick p
  ON h.entity = p.entity AND h.snapshot_at = p.as_of
UNION ALL
SELECT m.entity, CAST(NULL AS TIMESTAMP), m.uuid, m.data FROM mains m
WHERE m.entity NOT IN (SELECT entity FROM pick)"""

CHANGE_TIMELINE_SQL = over_replay("""
SELECT *, CAST(row_number() OVER (PARTITION BY entity, uuid, field_name
       ORDER BY changed_at, old_value NULLS FIRST, new_value NULLS FIRST, context NULLS FIRST) AS INTEGER)
       AS change_no
FROM log WHERE uuid IS NOT NULL""")

FIELD_CHANGE_FREQUENCY_SQL = over_replay(f"""
SELECT entity, field_name, count(*) AS n_changes, count(DISTINCT uuid) AS n_records,
       count(*) FILTER (WHERE new_value IS NULL) AS n_to_null,
       count(*) FILTER (WHERE old_value IS NULL) AS n_from_null
FROM log WHERE field_name NOT IN {ALL_TAGS_SQL} GROUP BY entity, field_name""")

CHANGE_SUMMARY_PER_RUN_SQL = over_replay(f"""
SELECT entity, changed_at,
       count(*) FILTER (WHERE field_name NOT IN {ALL_TAGS_SQL}) AS n_changed_cells,
       count(DISTINCT uuid) FILTER (WHERE field_name NOT IN {ALL_TAGS_SQL}) AS n_records_changed,
       count(*) FILTER (WHERE field_name IN {NEW_TAGS_SQL}) AS n_new,
       count(*) FILTER (WHERE field_name IN {DELETED_TAGS_SQL}) AS n_deleted
FROM log GROUP BY entity, changed_at""")

TOP_EDITED_RECORDS_SQL = over_replay(f"""
SELECT entity, rank, uuid, n_changes FROM (
  SELECT entity, uuid, n_changes,
         CAST(row_number() OVER (PARTITION BY entity ORDER BY n_changes DESC, uuid) AS INTEGER) AS rank
  FROM (SELECT entity, uuid, count(*) AS n_changes FROM log
        WHERE field_name NOT IN {ALL_TAGS_SQL} AND uuid IS NOT NULL GROUP BY entity, uuid))
WHERE rank <= 10""")

COSMETIC_CHANGES_SQL = over_replay(f"""
SELECT * FROM log WHERE field_name NOT IN {ALL_TAGS_SQL} AND old_value IS NOT NULL AND new_value IS NOT NULL
  AND lower(regexp_replace(old_value, '^\\s+|\\s+$', '', 'g'))
    = lower(regexp_replace(new_value, '^\\s+|\\s+$', '', 'g'))""")

FLIP_FLOP_CELLS_SQL = over_replay(f"""
, cells AS (SELECT *, row_number() OVER (PARTITION BY entity, uuid, field_name
            ORDER BY changed_at, old_value NULLS FIRST, new_value NULLS FIRST) AS pos
            FROM log WHERE field_name NOT IN {ALL_TAGS_SQL} AND uuid IS NOT NULL)
SELECT entity, uuid, field_name, count(*) AS n_changes FROM cells c
WHERE EXISTS (SELECT 1 FROM cells i JOIN cells j ON i.entity = j.entity AND i.uuid = j.uuid
              AND i.field_name = j.field_name AND i.pos < j.pos
              AND i.old_value IS NOT DISTINCT FROM j.new_value AND i.new_value IS NOT DISTINCT FROM j.old_value
              WHERE i.entity = c.entity AND i.uuid = c.uuid AND i.field_name = c.field_name)
GROUP BY entity, uuid, field_name""")

ACCOUNT_CHANGE_ACTIVITY_SQL = over_replay(f"""
SELECT CASE entity WHEN 'centers' THEN context[2] ELSE context[1] END AS account, entity,
       count(*) FILTER (WHERE field_name NOT IN {ALL_TAGS_SQL}) AS n_changed,
       count(*) FILTER (WHERE field_name IN {NEW_TAGS_SQL}) AS n_new,
       count(*) FILTER (WHERE field_name IN {DELETED_TAGS_SQL}) AS n_deleted
FROM log WHERE entity <> 'functions' GROUP BY 1, 2""")

CHANGED_RECORDS_FEED_SQL = over_replay(f"""
, mains AS ({mains_as_maps_sql()})
SELECT m.entity, m.uuid, m.data FROM mains m
WHERE m.uuid IS NOT NULL AND m.uuid <> 'nan' AND EXISTS (
  SELECT 1 FROM log l WHERE l.entity = m.entity AND l.uuid = m.uuid
  AND l.changed_at >= TIMESTAMP '2025-03-01 00:00:00')""")

REKEY_CANDIDATES_SQL = over_replay(f"""
SELECT DISTINCT d.entity, d.changed_at, d.old_value AS label, d.uuid AS old_uuid, n.uuid AS new_uuid
FROM log d JOIN log n ON d.entity = n.entity AND d.changed_at = n.changed_at AND d.old_value = n.new_value
WHERE d.field_name IN {DELETED_TAGS_SQL} AND n.field_name IN {NEW_TAGS_SQL}
  AND d.uuid IS NOT NULL AND d.uuid <> 'nan' AND n.uuid IS NOT NULL AND n.uuid <> 'nan' AND d.uuid <> n.uuid""")

def _new_rows_latest_snapshot_sql() -> str:
    def per_entity(fn):
        return entity_case(fn).replace("CASE entity", "CASE m.entity")
    context = per_entity(lambda s: "[" + ", ".join(f"m.data['{c}']" for c in s.context) + "]")
    tag = per_entity(lambda s: f"'{s.new_tag}'")
    label = per_entity(lambda s: f"m.data['{s.label}']")
    return f"""
WITH mains AS ({mains_as_maps_sql()}),
latest AS (SELECT entity, max(snapshot_at) AS s FROM main_history GROUP BY entity)
SELECT m.entity, m.uuid, {context} AS context, {tag} AS field_name, CAST(NULL AS VARCHAR) AS old_value,
       {label} AS new_value, TIMESTAMP '{DEFAULT_RUN_TS}' AS changed_at
FROM mains m
WHERE m.uuid IS NULL OR NOT EXISTS (
  SELECT 1 FROM main_history h JOIN latest l ON h.entity = l.entity AND h.snapshot_at = l.s
  WHERE h.entity = m.entity AND h.uuid = m.uuid)"""


NEW_ROWS_LATEST_SNAPSHOT_SQL = _new_rows_latest_snapshot_sql()

RETURNED_KEYS_SQL = f"""
WITH mains AS ({mains_as_maps_sql()}),
t AS (SELECT entity, snapshot_at, row_number() OVER (PARTITION BY entity ORDER BY snapshot_at) AS idx
      FROM (SELECT DISTINCT entity, snapshot_at FROM main_history)),
states AS (SELECT entity, idx, snapshot_at AS state_at FROM t
           UNION ALL SELECT e.entity, coalesce(max(t.idx), 0) + 1, NULL
           FROM (SELECT DISTINCT entity FROM mains) e LEFT JOIN t ON t.entity = e.entity GROUP BY e.entity),
present AS (SELECT DISTINCT h.entity, h.uuid, t.idx FROM main_history h
            JOIN t ON t.entity = h.entity AND t.snapshot_at = h.snapshot_at
            WHERE h.uuid IS NOT NULL AND h.uuid <> 'nan'
            UNION
            SELECT DISTINCT m.entity, m.uuid, s.idx FROM mains m JOIN states s
            ON s.entity = m.entity AND s.state_at IS NULL WHERE m.uuid IS NOT NULL AND m.uuid <> 'nan'),
gaps AS (SELECT entity, uuid, idx, lag(idx) OVER (PARTITION BY entity, uuid ORDER BY idx) AS prev FROM present)
SELECT g.entity, g.uuid, a.state_at AS last_seen, b.state_at AS back_in
FROM gaps g JOIN states a ON a.entity = g.entity AND a.idx = g.prev
JOIN states b ON b.entity = g.entity AND b.idx = g.idx
WHERE g.idx - g.prev > 1"""
