"""Stored sync runs: archive, replace and log, surviving a stop at any write.

Store layout under ``root`` (a folder shared by the cluster):

* ``main/<entity>/``            current table, the entity's fixed columns
* ``history/entity=<e>/run=<r>/`` one snapshot per run ``[snapshot_at, uuid, data]``
* ``change_log/entity=<e>/run=<r>/`` the log rows of one run
* ``crowded_log/entity=<e>/run=<r>/`` cells of uuids that many rows share; the log has a row
  for every differing pair of them, made when it is read
* ``runs/batch=<b>/``           ledger of completed runs
* ``batches/<b>/``              manifest and staged inputs of a batch of runs

A call loads every accepted export that is not in the ledger, in order of
export time then id, as one *batch*:

1. validate every export before anything is written; write the manifest;
2. stage the cleaned rows of the batch and a copy of the outgoing main tables,
   so later steps never read a table the batch rewrites;
3. compute the archive and the log of all runs from the staged copy and the
   history written before the batch (:mod:`.chain`);
4. overwrite the batch's history partitions, then its log partitions
   (idempotent per run), then each main table, then record the runs.

Each finished step leaves a marker in the batch's folder. A stopped batch is found
by its manifest and goes on with the first step that has none; the result equals an
uninterrupted run. One writer
per store is assumed. Readers of ``main`` may see a table of the batch before
its log is recorded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..entities import ENTITIES
from ..operators.changes import compare_cells
from ..operators.history import main_as_state
from ..sources.store import stored
from ..sources.sheets import added_columns, clean_exports, validate_exports
from ..sources.store import exists, list_folders, read_text, write_table, write_text
from ..spec import EntitySpec
from .chain import archived_rows, chain_log

STEPS = ("manifest", "staging", "history", "log", "main", "ledger")

HISTORY_STORE_SCHEMA = T.StructType([
    T.StructField("snapshot_at", T.TimestampNTZType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType(), True)),
    T.StructField("entity", T.StringType()),
    T.StructField("run", T.StringType()),
])

LOG_STORE_SCHEMA = T.StructType([
    T.StructField("run_seq", T.IntegerType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("context", T.ArrayType(T.StringType(), True)),
    T.StructField("field_name", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("entity", T.StringType()),
    T.StructField("run", T.StringType()),
])

CROWDED_STORE_SCHEMA = T.StructType([
    *LOG_STORE_SCHEMA.fields[:5],
    T.StructField("is_new", T.BooleanType()),
    T.StructField("value", T.StringType()),
    *LOG_STORE_SCHEMA.fields[7:],
])

_MAP = T.MapType(T.StringType(), T.StringType(), True)

STAGED_LOADS_SCHEMA = T.StructType([
    T.StructField("run_seq", T.IntegerType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("data", _MAP),
    T.StructField("entity", T.StringType()),
])

STAGED_MAIN_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("data", _MAP),
    T.StructField("entity", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("run_seq", T.IntegerType()),
    T.StructField("run", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("batch", T.StringType()),
])


QUARANTINE_SCHEMA = "export_id bigint, entity string, run_ts timestamp_ntz, reason string"


class SyncStopped(RuntimeError):
    """Raised by ``stop_after`` to simulate a crash after a write."""


@dataclass(frozen=True)
class SyncOptions:
    baseline: str = "latest"       # or "this_run"
    new_scope: str = "history"     # or "baseline"
    missing_as: str | None = None  # "nan" reproduces the older loader
    fields: str = "old"            # or "union"
    skip_stale: bool = False       # skip exports not later than the last one loaded


def run_key(ts, export_id) -> str:
    return f"{ts:%Y%m%dT%H%M%S%f}-{export_id}"


class SyncStore:
    """The stored tables of a set of entities under ``root``.

    A store can start from existing tables without copying them: ``base``
    history rows (entity-tagged) and ``base`` main tables are read as they
    are, new snapshots and logs are written under ``root``, and a main table
    written under ``root`` replaces its base."""

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[EntitySpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {s.name: s for s in (ENTITIES.values() if specs is None else specs)}
        self.base_history: DataFrame | None = None
        self.base_mains: dict[str, DataFrame] = {}

    # ---- paths and reads -------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def history(self) -> DataFrame:
        own = self.spark.read.schema(HISTORY_STORE_SCHEMA).parquet(self.path("history"))
        if self.base_history is None:
            return own
        # A rewritten history holds the base rows itself.
        read = [e for e in self.specs if not exists(self.spark, self.path("imported", e))]
        base = self.base_history.where(F.col("entity").isin(read)).select(
            "snapshot_at", "uuid", "data", "entity", F.lit("base").alias("run"))
        return base.unionByName(own)

    def change_log(self) -> DataFrame:
        """The log rows of all runs."""
        log, cells = self.written_log(), self.crowded_log()
        if cells is None:
            return log
        return log.unionByName(compare_cells(cells, ["run_seq", "export_id", "changed_at", "entity", "run"]))

    def written_log(self) -> DataFrame:
        """The log rows that are stored as such."""
        return self.spark.read.schema(LOG_STORE_SCHEMA).parquet(self.path("change_log"))

    def crowded_log(self) -> DataFrame | None:
        """The cells that the other log rows are made from, if there are any."""
        if exists(self.spark, self.path("crowded_log")):
            return self.spark.read.schema(CROWDED_STORE_SCHEMA).parquet(self.path("crowded_log"))

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.path("runs"))

    def seen_keys(self, exclude_batch: str | None = None) -> DataFrame:
        """Every key ever archived, ``[entity, uuid]`` (may repeat across
        batches). Built once from the history, then extended by each batch, so
        the new-row check reads keys instead of every archived row."""
        path = self.path("seen")
        if not exists(self.spark, f"{path}/batch=base/_DONE"):
            keys = self.history().where(F.col("uuid").isNotNull()).select("entity", "uuid").distinct()
            write_table(keys.withColumn("batch", F.lit("base")), path, partition_by=("batch",), dynamic=True)
            write_text(self.spark, f"{path}/batch=base/_DONE", "")
        seen = self.spark.read.schema("entity string, uuid string, batch string").parquet(path)
        if exclude_batch is not None:
            seen = seen.where(F.col("batch") != exclude_batch)
        return seen.select("entity", "uuid")

    def quarantine(self) -> DataFrame:
        """Exports that were rejected or skipped, with the reason."""
        if not exists(self.spark, self.path("quarantine")):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(
            "entity string, run_ts timestamp_ntz, reason string, export_id bigint").parquet(
            self.path("quarantine")).select("export_id", "entity", "run_ts", "reason")

    def main(self, entity: str) -> DataFrame:
        spec = self.specs[entity]
        if entity in self.base_mains and not exists(self.spark, self.path("main", entity, "_SUCCESS")):
            base = self.base_mains[entity]
            return base.select(*[F.col(c) if c in base.columns else F.lit(None).cast("string").alias(c) for c in spec.columns])
        return self.spark.read.schema(spec.main_schema()).parquet(self.path("main", entity))

    def main_states(self, entities: Iterable[str]) -> DataFrame:
        out = None
        for e in entities:
            part = main_as_state(self.main(e), self.specs[e])
            out = part if out is None else out.unionByName(part)
        return out

    def add_columns(self, headers: DataFrame, exports: DataFrame) -> "SyncStore":
        """Give each entity the columns that its exports or its stored main table have beyond
        its own. They are null wherever a table or an export lacks them."""
        new = {e: list(names) for e, names in added_columns(headers, exports, self.specs.values()).items()}
        for name, spec in self.specs.items():
            if exists(self.spark, self.path("main", name, "_SUCCESS")):
                new[name] = [*self.spark.read.parquet(self.path("main", name)).columns, *new.get(name, [])]
            self.specs[name] = spec.with_columns(dict.fromkeys([*spec.columns, *new.get(name, [])]))
        return self

    # ---- set-up ----------------------------------------------------------------------------
    def create_tables(self) -> "SyncStore":
        """Empty main, history, change-log and ledger tables with fixed schemas
        (main tables only where no base table stands in for them)."""
        empty = self.spark.createDataFrame
        for name, spec in self.specs.items():
            if name not in self.base_mains and not exists(self.spark, self.path("main", name)):
                empty([], spec.main_schema()).write.mode("overwrite").parquet(self.path("main", name))
        for sub, schema in (("history", HISTORY_STORE_SCHEMA), ("change_log", LOG_STORE_SCHEMA),
                            ("runs", RUNS_SCHEMA)):
            if not exists(self.spark, self.path(sub)):
                empty([], schema).write.mode("overwrite").parquet(self.path(sub))
        return self

    def seed(self, history: DataFrame, mains: dict[str, DataFrame]) -> "SyncStore":
        """Start the store from existing tables, read in place: entity-tagged
        history rows and main tables with the entities' columns."""
        self.base_history = history
        self.base_mains = {k: v for k, v in mains.items() if k in self.specs}
        return self.create_tables()


def _stop(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise SyncStopped(f"stopped after {step}")


def sync_exports(store: SyncStore, rows: DataFrame, headers: DataFrame, exports: DataFrame,
                 options: SyncOptions = SyncOptions(), stop_after: str | None = None) -> int:
    """Load every pending accepted export of the store's entities (finishing a
    stopped batch first). Returns the number of runs completed by this call."""
    spark = store.spark
    done = _resume(store, _export_loads(store, rows, headers, exports), stop_after)
    finished = store.ledger().select("export_id")
    exports = exports.where(F.col("worksheet").isin(list(store.specs))).join(finished, "export_id", "left_anti")
    rows = rows.join(F.broadcast(exports.select("export_id")), "export_id", "left_semi")
    # One row per export, computed once (a cleaning pass over keyed worksheets).
    checks = stored(validate_exports(rows, headers, exports, missing_as=options.missing_as,
                                     specs=store.specs.values()))
    accepted = checks.where("accepted").select("export_id", F.col("worksheet").alias("entity"),
                                               F.col("exported_at").alias("run_ts"))
    pending = accepted.orderBy("entity", "run_ts", "export_id").collect()
    stale = []
    if options.skip_stale:
        last = {r["entity"]: r["run_ts"] for r in store.ledger().groupBy("entity").agg(
            F.max("run_ts").alias("run_ts")).collect()}
        kept = []
        for r in sorted(pending, key=lambda r: r["export_id"]):  # arrival order
            if r["entity"] in last and r["run_ts"] <= last[r["entity"]]:
                stale.append((int(r["export_id"]), r["entity"], r["run_ts"], "stale"))
                continue
            last[r["entity"]] = r["run_ts"]
            kept.append(r)
        pending = sorted(kept, key=lambda r: (r["entity"], r["run_ts"], r["export_id"]))
    quarantine = checks.where(~F.col("accepted")).select(
        "export_id", F.col("worksheet").alias("entity"), F.col("exported_at").alias("run_ts"), "reason")
    if stale:
        quarantine = quarantine.unionByName(spark.createDataFrame(stale, QUARANTINE_SCHEMA))
    # Rejected and skipped exports are recorded with their reason; nothing else is written for them.
    write_table(quarantine, store.path("quarantine"), partition_by=("export_id",), dynamic=True)
    if not pending:
        return done
    prior = {r["entity"]: r["n"] for r in store.ledger().groupBy("entity").agg(
        F.max("run_seq").alias("n")).collect()}
    runs, seq = [], {}
    for r in pending:
        e = r["entity"]
        seq[e] = seq.get(e, prior.get(e) or 0) + 1
        runs.append({"entity": e, "export_id": int(r["export_id"]), "run_ts": r["run_ts"].isoformat(),
                     "run_seq": seq[e], "run": run_key(r["run_ts"], r["export_id"])})
    batch = uuid.uuid4().hex[:16]
    manifest = {"batch": batch, "options": options.__dict__, "runs": runs}
    write_text(spark, store.path("batches", batch, "MANIFEST.json"), json.dumps(manifest))
    _stop("manifest", stop_after)
    _run_batch(store, manifest, _export_loads(store, rows, headers, exports), stop_after)
    return done + len(runs)


def _export_loads(store, rows, headers, exports):
    def build(runs: DataFrame, options: SyncOptions) -> DataFrame:
        ids = [r["export_id"] for r in runs.select("export_id").collect()]
        clean = clean_exports(rows, headers, exports.where(F.col("export_id").isin(ids)),
                              missing_as=options.missing_as, specs=store.specs.values())
        return clean.join(runs.select("export_id", "entity", "run_seq"), "export_id").select(
            "entity", "run_seq", "export_id", "row_no", F.col("record")["uuid"].alias("uuid"),
            F.col("record").alias("data"))
    return build


def sync_frames(store: SyncStore, spec: EntitySpec, versions, options: SyncOptions = SyncOptions(),
                stop_after: str | None = None) -> int:
    """Load ready tables of one entity, one run each: ``versions`` is a list of
    ``(run_ts, DataFrame)`` with the entity's columns. The run's load number
    (from 1) stands in for an export id.

    A run is known by its ``run_ts``: a call with the same versions finishes what a
    stopped one began, and skips the runs that are recorded already."""
    import datetime as dt
    versions = [(dt.datetime.fromisoformat(ts) if isinstance(ts, str) else ts, df) for ts, df in versions]
    recorded = {r["run_ts"] for r in store.ledger().where(F.col("entity") == spec.name).select("run_ts").collect()}
    frames = {ts.isoformat(): df for ts, df in versions}

    def build(runs: DataFrame, _options: SyncOptions) -> DataFrame:
        out = None
        for r in runs.collect():
            df = frames.get(r["run_ts"].isoformat()) if r["entity"] == spec.name else None
            if df is None:
                raise RuntimeError(f"the stopped load of {r['entity']} at {r['run_ts']} needs its input again")
            part = df.select(F.lit(spec.name).alias("entity"), F.lit(r["run_seq"]).alias("run_seq"),
                             F.lit(r["export_id"]).cast("bigint").alias("export_id"),
                             F.monotonically_increasing_id().alias("row_no"),
                             F.col(spec.key).cast("string").alias("uuid"),
                             F.map_from_arrays(F.array(*[F.lit(c) for c in spec.columns]),
                                               F.array(*[F.col(c).cast("string") for c in spec.columns]))
                             .alias("data"))
            out = part if out is None else out.unionByName(part)
        return out

    done = _resume(store, build, stop_after, gather=False)
    if done:
        recorded |= {r["run_ts"] for r in store.ledger().where(F.col("entity") == spec.name).select("run_ts").collect()}
    if all(ts in recorded for ts, _ in versions):
        return done
    prior = store.ledger().where(F.col("entity") == spec.name).agg(F.max("run_seq")).first()[0] or 0
    runs = []
    for i, (ts, _) in enumerate(versions, start=1):
        if ts not in recorded:
            runs.append({"entity": spec.name, "export_id": i, "run_ts": ts.isoformat(),
                         "run_seq": prior + len(runs) + 1, "run": run_key(ts, i)})
    batch = uuid.uuid4().hex[:16]
    manifest = {"batch": batch, "options": options.__dict__, "runs": runs}
    write_text(store.spark, store.path("batches", batch, "MANIFEST.json"), json.dumps(manifest))
    _stop("manifest", stop_after)
    _run_batch(store, manifest, build, stop_after, gather=False)
    return done + len(runs)


def _resume(store, build, stop_after, gather: bool = True) -> int:
    """Finish batches that have a manifest but no completion marker. Their
    inputs are read from the staged copy when staging had completed;
    otherwise ``build`` stages them again. Later steps that had completed are
    not repeated. The options are those it began with."""
    spark = store.spark
    if not exists(spark, store.path("batches")):
        return 0
    fs_list = list_folders(spark, store.path("batches"))
    n = 0
    for b in sorted(fs_list):
        if exists(spark, store.path("batches", b, "DONE")):
            continue
        text = read_text(spark, store.path("batches", b, "MANIFEST.json"))
        if text is None:
            continue
        manifest = json.loads(text)
        _run_batch(store, manifest, build, stop_after, gather)
        n += len(manifest["runs"])
    return n


def _runs_frame(spark, manifest) -> DataFrame:
    import datetime as dt
    return spark.createDataFrame(
        [(r["entity"], r["export_id"], dt.datetime.fromisoformat(r["run_ts"]), r["run_seq"], r["run"])
         for r in manifest["runs"]],
        "entity string, export_id bigint, run_ts timestamp_ntz, run_seq int, run string")


def _run_batch(store: SyncStore, manifest: dict, build, stop_after: str | None, gather: bool = True) -> None:
    """Do the steps of a batch that aren't finished. ``gather``: rows of a run come from many tasks
    and are brought together for staging; tables that are each a run need no shuffle."""
    spark = store.spark
    options = SyncOptions(**manifest["options"])
    b = manifest["batch"]
    # One row per run, stored so that joins broadcast it: joined by a shuffle, all rows of a run would meet in one task.
    runs = stored(_runs_frame(spark, manifest))
    entities = sorted({r["entity"] for r in manifest["runs"]})
    staged = store.path("batches", b, "loads")
    base = store.path("batches", b, "base_main")


    def finished(mark: str) -> bool:
        return exists(spark, store.path("batches", b, mark))

    def finish(mark: str) -> None:
        write_text(spark, store.path("batches", b, mark), "")

    if not finished("STAGED"):
        loads = build(runs, options).select(F.col("run_seq").cast("int"), F.col("export_id").cast("bigint"),
                                   F.col("row_no").cast("bigint"), "uuid", "data", "entity")
        write_table(loads, staged, partition_by=("entity", "run_seq"), gather=gather)
        write_table(store.main_states(entities), base, partition_by=("entity",), gather=False)
        finish("STAGED")
    _stop("staging", stop_after)

    # The chain numbers states within the batch: main is state 0, run i of the batch is state i.
    offset = {}
    for r in manifest["runs"]:
        offset[r["entity"]] = min(offset.get(r["entity"], r["run_seq"]), r["run_seq"])
    shift = None
    for e, first in offset.items():
        shift = (F.when(F.col("entity") == e, F.lit(first - 1)) if shift is None
                 else shift.when(F.col("entity") == e, F.lit(first - 1)))
    runs = runs.withColumn("run_seq", (F.col("run_seq") - shift).cast("int"))
    loads = spark.read.schema(STAGED_LOADS_SCHEMA).parquet(staged).withColumn(
        "run_seq", (F.col("run_seq") - shift).cast("int"))
    main0 = spark.read.schema(STAGED_MAIN_SCHEMA).parquet(base).select("entity", "uuid", "data")
    batch_runs = [r["run"] for r in manifest["runs"]]
    history = store.history().where(F.col("entity").isin(entities) & ~F.col("run").isin(batch_runs))
    hist = history.select("entity", "snapshot_at", "uuid", "data")
    specs = [store.specs[e] for e in entities]

    if not finished("ARCHIVED"):
        store.seen_keys(exclude_batch=b)  # lists the keys archived so far, before this batch adds its own
        arch = archived_rows(main0, loads.select("entity", "run_seq", "uuid", "data"), runs)
        arch = arch.join(runs.select("entity", "run_seq", "run"), ["entity", "run_seq"]).select(
            "snapshot_at", "uuid", "data", "entity", "run")
        # Staged files hold one run each, so no task has rows of many runs.
        write_table(arch, store.path("history"), partition_by=("entity", "run"), mode="overwrite", dynamic=True, gather=False)
        new_keys = (store.history().where(F.col("run").isin(batch_runs) & F.col("uuid").isNotNull())
                    .select("entity", "uuid").distinct().withColumn("batch", F.lit(b)))
        write_table(new_keys, store.path("seen"), partition_by=("batch",), dynamic=True, gather=False)
        finish("ARCHIVED")
    _stop("history", stop_after)

    if not finished("LOGGED"):
        seen = store.seen_keys(exclude_batch=b).where(F.col("entity").isin(entities))
        log, cells = chain_log(hist, main0, runs, loads.select("entity", "run_seq", "uuid", "data"),
                               baseline=options.baseline, new_scope=options.new_scope, fields=options.fields,
                               seen_keys=seen, specs=specs)

        def of_run(rows: DataFrame, schema: T.StructType) -> DataFrame:
            return rows.join(runs.select("entity", "run_seq", "run"), ["entity", "run_seq"]).withColumn(
                "run_seq", F.col("run_seq") + shift).select(*[F.col(f.name).cast(f.dataType) for f in schema])

        if cells is not None:
            write_table(of_run(cells, CROWDED_STORE_SCHEMA), store.path("crowded_log"), partition_by=("entity", "run"), dynamic=True)
        write_table(of_run(log, LOG_STORE_SCHEMA), store.path("change_log"), partition_by=("entity", "run"), dynamic=True)
        finish("LOGGED")
    _stop("log", stop_after)

    if not finished("LOADED"):
        last = {}
        for r in manifest["runs"]:
            last[r["entity"]] = max(last.get(r["entity"], 0), r["run_seq"] - offset[r["entity"]] + 1)
        for e in entities:
            spec = store.specs[e]
            final = loads.where((F.col("entity") == e) & (F.col("run_seq") == last[e]))
            df = final.select(*[F.col("data")[c].alias(c) for c in spec.columns])
            df.write.mode("overwrite").parquet(store.path("main", e))
        finish("LOADED")
    _stop("main", stop_after)

    counts = loads.groupBy("entity", "run_seq").agg(F.count(F.lit(1)).alias("n_rows"))
    ledger = runs.join(counts, ["entity", "run_seq"], "left").select(
        "entity", "export_id", "run_ts", (F.col("run_seq") + shift).cast("int").alias("run_seq"), "run",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.lit(b).alias("batch"))
    write_table(ledger, store.path("runs"), partition_by=("batch",), mode="overwrite", dynamic=True)
    _stop("ledger", stop_after)
    write_text(spark, store.path("batches", b, "DONE"), "")
