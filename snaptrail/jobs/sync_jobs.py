"""Sync jobs: replay the worksheet exports of ``data_dir`` against its stored
main and history tables, one run per accepted export, in a fresh store under
the session's shared checkpoint folder. Each job returns the change log the
runs wrote, read back from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..entities import ENTITIES
from ..operators.changes import diff_states, flatten_context
from ..operators.history import latest_snapshot, mains_as_states
from ..plans import repair
from ..plans.repair import undo_run
from ..plans.sync import STEPS, SyncOptions, SyncStopped, SyncStore, sync_exports
from ..session import work_root
from ..sources.sheets import clean_exports, validate_exports
from ..sources.store import stored
from ..sources.tables import read_history, read_mains, read_table
from ..spec import LOG_COLUMNS, EntitySpec


def exports_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(sheet_rows, sheet_headers, sheet_exports)`` with times as ``timestamp_ntz``."""
    exports = read_table(spark, data_dir, "sheet_exports").withColumn(
        "exported_at", F.col("exported_at").cast("timestamp_ntz"))
    return read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "sheet_headers"), exports


def seeded_store(spark: SparkSession, data_dir: str, purpose: str, entities=None) -> SyncStore:
    specs = [ENTITIES[e] for e in (entities or ENTITIES)]
    store = SyncStore(spark, work_root(spark, purpose), specs)
    names = [s.name for s in specs]
    return store.seed(read_history(spark, data_dir, names), read_mains(spark, data_dir, specs))


def store_log(store: SyncStore) -> DataFrame:
    return store.change_log().select(*LOG_COLUMNS)


def run_sync(spark: SparkSession, data_dir: str, *, entities=None, options: SyncOptions = SyncOptions(),
             purpose: str = "sync") -> SyncStore:
    store = seeded_store(spark, data_dir, purpose, entities)
    rows, headers, exports = exports_of(spark, data_dir)
    sync_exports(store, rows, headers, exports, options)
    return store


def custom_specs(sheets: DataFrame) -> list[EntitySpec]:
    """Entities described by configuration rows ``[worksheet, columns, primary_key, context, label, new_tag, deleted_tag]``."""
    return [EntitySpec(name=r["worksheet"], columns=tuple(r["columns"]), context=tuple(r["context"]), label=r["label"],
                       new_tag=r["new_tag"], deleted_tag=r["deleted_tag"], primary_key=r["primary_key"])
            for r in sheets.orderBy("worksheet").collect()]


def custom_worksheets_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync worksheets that only a configuration row describes, from their first export on."""
    store = SyncStore(spark, work_root(spark, "custom-sync"), custom_specs(read_table(spark, data_dir, "custom_sheets"))).create_tables()
    sync_exports(store, *(read_table(spark, data_dir, f"custom_{t}") for t in ("rows", "headers", "exports")))
    return store_log(store)


def _entity_sync(spark, data_dir, name) -> DataFrame:
    store = run_sync(spark, data_dir, entities=[name], purpose=f"{name}-sync")
    return flatten_context(store_log(store), ENTITIES[name])


def accounts_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "accounts")


def centers_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "centers")


def functions_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "functions")


def prospects_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "prospects")


def services_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "services")


def tech_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_sync(spark, data_dir, "tech")


def sync_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored run per worksheet: its newest accepted export loaded onto the
    stored tables (archive, replace, log)."""
    from pyspark.sql import Window
    rows, headers, exports = exports_of(spark, data_dir)
    checks = validate_exports(rows, headers, exports)
    w = Window.partitionBy("worksheet").orderBy(F.col("exported_at").desc(), F.col("export_id").desc())
    newest = checks.where("accepted").withColumn("_n", F.row_number().over(w)).where("_n = 1").select("export_id")
    store = seeded_store(spark, data_dir, "sync-cycle")
    sync_exports(store, rows, headers, exports.join(newest, "export_id", "left_semi"))
    return store_log(store)


def all_entities_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_log(run_sync(spark, data_dir, purpose="all-sync"))


def sync_baseline_this_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_log(run_sync(spark, data_dir, options=SyncOptions(baseline="this_run"),
                              purpose="sync-this-run"))


def sync_legacy_missing_as_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_log(run_sync(spark, data_dir, options=SyncOptions(missing_as="nan"),
                              purpose="sync-legacy-nan"))


def sync_new_scope_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_log(run_sync(spark, data_dir, options=SyncOptions(new_scope="baseline"),
                              purpose="sync-new-scope"))


def sync_union_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-entity sync with main tables that gain the columns added to their sheets."""
    store = seeded_store(spark, data_dir, "sync-union")
    rows, headers, exports = exports_of(spark, data_dir)
    sync_exports(store.add_columns(headers, exports), rows, headers, exports, SyncOptions(fields="union"))
    return store_log(store)


def undo_bad_run(spark: SparkSession, data_dir: str, bad_at: str = "2025-03-10 00:00:00", run_ts: str = "2025-04-01 00:00:00") -> DataFrame:
    """Take back what each entity's first load from ``bad_at`` on did; later edits stay."""
    store = seeded_store(spark, data_dir, "undo")
    undo_run(store, bad_at, run_ts)
    return store.main_states(store.specs)


def erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the people who asked for it; returns the prospects that are left, current and archived."""
    store = seeded_store(spark, data_dir, "erasure")
    repair.erase_people(store, read_table(spark, data_dir, "erasure_requests"))
    current = store.main_states(["prospects"]).select(F.lit(None).cast("timestamp_ntz").alias("snapshot_at"), "uuid", "data")
    return current.unionByName(store.history().where(F.col("entity") == "prospects").select("snapshot_at", "uuid", "data"))


def repair_renamed_accounts(spark: SparkSession, data_dir: str, run_ts: str = "2025-04-01 00:00:00") -> DataFrame:
    """Rows that still carry an account's former name get its present one."""
    return repair.follow_renames(seeded_store(spark, data_dir, "renames"), run_ts)


def sync_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-entity sync stopped after each kind of write in turn and
    restarted each time; the finished store equals an uninterrupted run."""
    store = seeded_store(spark, data_dir, "sync-restart")
    rows, headers, exports = exports_of(spark, data_dir)
    for step in STEPS:
        try:
            sync_exports(store, rows, headers, exports, stop_after=step)
        except SyncStopped:
            pass
    sync_exports(store, rows, headers, exports)
    return store_log(store)


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: accepted or not, rows loaded and change counts of its run."""
    from ..entities import DELETED_TAGS, NEW_TAGS
    from ..operators.changes import is_changed_cell
    from pyspark.sql import Window
    store = run_sync(spark, data_dir, purpose="sync-report")
    rows, headers, exports = exports_of(spark, data_dir)
    checks = validate_exports(rows, headers, exports)
    order = Window.partitionBy("worksheet").orderBy("exported_at", "export_id")
    counts = store.change_log().groupBy("export_id").agg(
        F.count(F.when(is_changed_cell(), 1)).alias("n_changed"),
        F.count(F.when(F.col("field_name").isin(list(NEW_TAGS)), 1)).alias("n_new"),
        F.count(F.when(F.col("field_name").isin(list(DELETED_TAGS)), 1)).alias("n_deleted"))
    loaded = store.ledger().select("export_id", "n_rows")
    z = F.lit(0).cast("bigint")
    return (checks.withColumn("run_order", F.row_number().over(order).cast("int"))
            .join(loaded, "export_id", "left").join(counts, "export_id", "left")
            .select("export_id", "worksheet", "run_order", "accepted", "reason",
                    F.coalesce("n_rows", z).alias("n_rows_loaded"),
                    *[F.coalesce(c, z).alias(c) for c in ("n_changed", "n_new", "n_deleted")]))


def first_load_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh empty tables per entity, then each worksheet's first accepted
    export loaded: every row is logged as new."""
    rows, headers, exports = exports_of(spark, data_dir)
    checks = validate_exports(rows, headers, exports)
    from pyspark.sql import Window
    w = Window.partitionBy("worksheet").orderBy("exported_at", "export_id")
    first = checks.where("accepted").withColumn("_n", F.row_number().over(w)).where("_n = 1").select("export_id")
    store = SyncStore(spark, work_root(spark, "bootstrap")).create_tables()
    sync_exports(store, rows, headers, exports.join(first, "export_id", "left_semi"))
    return store_log(store)


def export_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log each accepted export would produce if loaded next onto the
    stored tables, each judged alone; nothing is written."""
    rows, headers, exports = exports_of(spark, data_dir)
    checks = validate_exports(rows, headers, exports).where("accepted")
    runs = stored(checks.select("export_id", F.col("worksheet").alias("entity"),
                               F.col("exported_at").alias("changed_at")))
    hist = read_history(spark, data_dir)
    main = mains_as_states(read_mains(spark, data_dir))
    non_empty = main.select("entity").distinct()
    base_rows = main.unionByName(
        latest_snapshot(hist).join(non_empty, "entity", "left_anti").select("entity", "uuid", "data"))
    by = ["export_id", "entity", "changed_at"]
    base = base_rows.join(runs, "entity").select(*by, "uuid", "data")
    clean = clean_exports(rows, headers, exports.join(runs.select("export_id"), "export_id", "left_semi"))
    cur = clean.join(runs, "export_id").select(*by, F.col("record")["uuid"].alias("uuid"),
                                               F.col("record").alias("data"))
    seen = hist.select("entity", "uuid").unionByName(main.select("entity", "uuid"))
    return diff_states(base, cur, by=by, seen=seen).select("export_id", *LOG_COLUMNS)


# ---- reference SQL (DuckDB, tables registered under their names) -------------------------

def _first_load_sql() -> str:
    from .sqltext import CLEAN_ROWS_CTES, NORMALIZED_HEADERS_SQL, entity_case, export_validation_sql
    def ctx():
        return entity_case(lambda s: "[" + ", ".join(f"rec['{c}']" for c in s.context) + "]")
    return f"""
WITH v AS ({export_validation_sql()}),
first AS (SELECT export_id, exported_at FROM (
            SELECT export_id, exported_at, row_number() OVER (PARTITION BY worksheet
                   ORDER BY exported_at, export_id) AS k FROM v WHERE accepted) WHERE k = 1),
n AS ({NORMALIZED_HEADERS_SQL}), {CLEAN_ROWS_CTES},
recs AS (SELECT export_id, row_no, worksheet AS entity,
                map(list(column_name ORDER BY i), list(value ORDER BY i)) AS rec
         FROM slots GROUP BY export_id, row_no, worksheet)
SELECT entity, rec['uuid'] AS uuid, {ctx()} AS context, {entity_case(lambda s: f"'{s.new_tag}'")} AS field_name,
       CAST(NULL AS VARCHAR) AS old_value, {entity_case(lambda s: f"rec['{s.label}']")} AS new_value,
       f.exported_at AS changed_at
FROM recs JOIN first f ON f.export_id = recs.export_id"""


FIRST_LOAD_BOOTSTRAP_SQL = _first_load_sql()
