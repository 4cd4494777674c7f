"""Jobs that rewrite stored tables: erasing people, undoing a load and following renamed accounts.

Every new table is staged before the first old one gives way. A stop in between is
made good by the next call, or by :func:`finish_replacements`: either nothing has
changed yet, or all staged tables are put in place. A call removes what it staged. One
that was stopped leaves it under ``replacements``, and working tables stay in the shared
checkpoint folder; after an erasure, clear both as part of your retention rules.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import context_of, match_key, payload_get, run_timestamp
from ..functions.text import collapse_case_space
from ..operators.history import main_as_state
from ..operators.merge import states_around, undo
from ..sources.store import exists, list_folders, read_text, remove_folder, stored, write_table, write_text
from .sync import SyncStopped, SyncStore


def replace_tables(store: SyncStore, tables: dict[str, DataFrame], partition_by: dict[str, str] | None = None,
                   imported: str | None = None, stop_after: str | None = None) -> None:
    """Replace folders of the store by new rows, which may be computed from the old ones.

    ``partition_by`` names the folders' partition columns. ``imported``: an entity whose
    base history is among the new rows and no longer read. ``stop_after``: "staging", or
    a folder's name, to stop there as a crash would."""
    job = store.path("replacements", uuid.uuid4().hex[:16])
    for n, table in enumerate(tables.values()):
        write_table(table, f"{job}/{n}")
    plan = {"tables": list(tables), "partition_by": partition_by or {}, "imported": imported}
    write_text(store.spark, f"{job}/READY.json", json.dumps(plan))
    if stop_after == "staging":
        raise SyncStopped("stopped after staging")
    _put_in_place(store, job, stop_after)
    remove_folder(store.spark, job)  # made above


def _put_in_place(store: SyncStore, job: str, stop_after: str | None = None) -> None:
    plan = json.loads(read_text(store.spark, f"{job}/READY.json"))
    for n, name in enumerate(plan["tables"]):
        by = plan["partition_by"].get(name)
        write_table(store.spark.read.parquet(f"{job}/{n}"), store.path(name), partition_by=(by,) if by else ())
        if stop_after == name:
            raise SyncStopped(f"stopped after {name}")
    if plan["imported"]:
        write_text(store.spark, store.path("imported", plan["imported"]), "")
    write_text(store.spark, f"{job}/DONE", "")


def finish_replacements(store: SyncStore) -> None:
    """Put the tables in place that a stopped call had staged completely."""
    if exists(store.spark, store.path("replacements")):
        for job in (store.path("replacements", name) for name in list_folders(store.spark, store.path("replacements"))):
            if exists(store.spark, f"{job}/READY.json") and not exists(store.spark, f"{job}/DONE"):
                _put_in_place(store, job)


def undo_run(store: SyncStore, bad_at, run_ts, stop_after: str | None = None) -> DataFrame:
    """Take back what each entity's first load at or after ``bad_at`` did to the main tables.

    The outgoing tables are archived at ``run_ts``, so that the next load logs the repair.
    Returns, and keeps under ``undone``, the cells that were edited again since the load and
    therefore keep their value."""
    finish_replacements(store)
    history, mains = store.history(), store.main_states(store.specs)
    tables, kept = undo(states_around(history.select("entity", "snapshot_at", "uuid", "data"), mains, bad_at), store.specs.values())
    tables = stored(tables, "repaired")
    touched = [r["entity"] for r in history.where(F.col("snapshot_at") >= run_timestamp(bad_at)).select("entity").distinct().collect()]
    run = "undo-" + "".join(c for c in str(run_ts) if c.isalnum())
    new = {f"undone/{run}": kept}
    for e in sorted(touched):
        out = mains.where(F.col("entity") == e)
        new[f"history/entity={e}/run={run}"] = out.select(run_timestamp(run_ts).alias("snapshot_at"), "uuid", "data")
        new[f"main/{e}"] = tables.where(F.col("entity") == e).select(*[F.col("data")[c].alias(c) for c in store.specs[e].columns])
    replace_tables(store, new, stop_after=stop_after)
    return store.spark.read.schema(kept.schema).parquet(store.path("undone", run))


def _email(value: Column) -> Column:
    """An email in the form in which it is compared; null where it says nothing."""
    plain = collapse_case_space(value)
    return F.when(~plain.isin("", "nan"), plain)


def erase_people(store: SyncStore, requests: DataFrame, entity: str = "prospects", email: str = "prospect_email",
                 stop_after: str | None = None) -> DataFrame:
    """Erase the people of ``requests [request_id, email]`` from main, history, log and staged inputs.

    Erased are all rows with one of the emails and all rows, in any state, that share the
    uuid of such a row. Log rows go by uuid, or if the email itself is the logged value.
    Returns, and keeps under ``erasures``, ``[request_id, n_rows]``."""
    spark, spec = store.spark, store.specs[entity]
    finish_replacements(store)
    known = match_key(F.col("uuid"), nan_is_null=True).isNotNull()
    asked = stored(requests.select(_email(F.col("email")).alias("email")).where("email is not null").distinct(), "asked")
    address = _email(payload_get("data", email)).alias("email")
    history = store.history().where(F.col("entity") == entity)
    main = main_as_state(store.main(entity), spec)
    rows = main.select("uuid", address).unionByName(history.select("uuid", address))
    found = rows.join(asked, "email", "left_semi")
    people = stored(found.where(known).distinct(), "people")
    ids = people.select("uuid").distinct()

    def left(table: DataFrame, *addresses: Column) -> DataFrame:
        table = table.join(ids, "uuid", "left_anti")
        for a in addresses:
            table = table.join(asked.select(F.col("email").alias("_asked")), a == F.col("_asked"), "left_anti")
        return table

    counts = rows.where(known).select("uuid").join(people, "uuid").select("email").unionByName(found.where(~known).select("email")) \
        .groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    report = requests.select("request_id", _email(F.col("email")).alias("email")).join(counts, "email", "left") \
        .select("request_id", F.coalesce("n", F.lit(0)).alias("n_rows"))
    in_data = _email(payload_get("data", email))
    logged = lambda c: F.when(F.col("field_name") == email, _email(F.col(c)))
    job = uuid.uuid4().hex[:16]
    new = {
        f"main/{entity}": left(main, in_data).select(*[F.col("data")[c].alias(c) for c in spec.columns]),
        f"history/entity={entity}": left(history, in_data).select("snapshot_at", "uuid", "data", "run"),
        f"change_log/entity={entity}": left(store.written_log().where(F.col("entity") == entity), logged("old_value"), logged("new_value")).drop("entity"),
        f"erasures/{job}": report,
    }
    by_run = [f"history/entity={entity}", f"change_log/entity={entity}"]
    if exists(spark, store.path("crowded_log", f"entity={entity}")):
        by_run.append(f"crowded_log/entity={entity}")
        new[by_run[-1]] = left(store.crowded_log().where(F.col("entity") == entity), logged("value")).drop("entity")
    if exists(spark, store.path("batches")):
        for b in list_folders(spark, store.path("batches")):
            for part in (f"batches/{b}/{t}/entity={entity}" for t in ("loads", "base_main")):
                if exists(spark, store.path(part)):
                    new[part] = left(spark.read.parquet(store.path(part)), in_data)
    replace_tables(store, new, dict.fromkeys(by_run, "run"), imported=entity, stop_after=stop_after)
    return spark.read.schema(report.schema).parquet(store.path("erasures", job))


ACCOUNT = "account_global_legal_name"


def renamed_accounts(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """``[former_name, name]``: names that no account bears at present and exactly one bore formerly, with its present name."""
    present = accounts.select("uuid", F.col(ACCOUNT).alias("name"))
    past = history.where(F.col("entity") == "accounts").select("uuid", payload_get("data", ACCOUNT).alias("former_name")).where("former_name != 'nan'").distinct()
    former = past.join(present, "uuid").where(~F.col("former_name").eqNullSafe(F.col("name"))) \
        .groupBy("former_name").agg(F.countDistinct("uuid").alias("n"), F.first("name").alias("name")).where("n = 1 and name is not null")
    return former.join(present.select(F.col("name").alias("former_name")), "former_name", "left_anti").select("former_name", "name")


def follow_renames(store: SyncStore, run_ts, stop_after: str | None = None) -> DataFrame:
    """Give rows that carry an account's former name its present one, in all tables that refer to accounts.

    The outgoing tables are archived at ``run_ts`` and every repaired cell is logged. Returns, and keeps
    under ``renamed``, the rows of these tables: ``[entity, uuid, former_name, data]``; ``former_name`` is
    null where nothing was replaced."""
    finish_replacements(store)
    names = stored(renamed_accounts(store.main("accounts"), store.history()), "renames")
    entities = [e for e, spec in store.specs.items() if e != "accounts" and ACCOUNT in spec.columns]
    old = store.main_states(entities)
    new = F.transform_values("data", lambda c, v: F.when((c == ACCOUNT) & F.col("name").isNotNull(), F.col("name")).otherwise(v))
    repaired = stored(old.withColumn("former_name", payload_get("data", ACCOUNT)).join(names, "former_name", "left")
                      .select("entity", "uuid", F.when(F.col("name").isNotNull(), F.col("former_name")).alias("former_name"), new.alias("data")), "repaired")
    run = "rename-" + "".join(c for c in str(run_ts) if c.isalnum())
    at = run_timestamp(run_ts)
    specs = [store.specs[e] for e in entities]
    log = repaired.where(F.col("former_name").isNotNull()).select(
        "entity", F.lit(None).cast("int").alias("run_seq"), F.lit(None).cast("bigint").alias("export_id"), "uuid",
        context_of(F.col("data"), F.col("entity"), specs).alias("context"), F.lit(ACCOUNT).alias("field_name"),
        F.col("former_name").alias("old_value"), payload_get("data", ACCOUNT).alias("new_value"), at.alias("changed_at"))
    tables = {f"renamed/{run}": repaired}
    for spec in specs:
        own = F.col("entity") == spec.name
        tables[f"history/entity={spec.name}/run={run}"] = old.where(own).select(at.alias("snapshot_at"), "uuid", "data")
        tables[f"change_log/entity={spec.name}/run={run}"] = log.where(own).drop("entity")
        tables[f"main/{spec.name}"] = repaired.where(own).select(*[F.col("data")[c].alias(c) for c in spec.columns])
    replace_tables(store, tables, stop_after=stop_after)
    return store.spark.read.schema(repaired.schema).parquet(store.path("renamed", run))
