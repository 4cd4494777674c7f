"""Change detection between two states of keyed tables.

A *state* is a DataFrame ``[entity, changed_at, uuid, data]`` (plus any extra
grouping columns) where ``data`` maps column names to text. Each distinct value
of the grouping columns is one *transition*: the baseline rows of that group are
compared with its current rows. One call therefore diffs any number of
entities, runs or snapshot pairs in a single plan:

* changed cells and deleted rows: one left join from baseline to current rows
  on ``(group, uuid)``; pairs explode the baseline payload and keep the
  null-safe differences, rows without a partner are deleted;
* new rows: current rows whose uuid was never archived (left join to a
  first-seen key table) or, optionally, is absent from the baseline.

A null uuid never matches, so such rows are new in one run and deleted in the
next. Repeated uuids are compared pair by pair and results are never
deduplicated: the log is a bag.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..entities import ALL_TAGS, ENTITIES
from ..functions.payload import (
    context_of, deleted_tag_of, differs, label_of, match_key, new_tag_of, payload_get,
)
from ..spec import LOG_COLUMNS, EntitySpec

KINDS = ("changed", "new", "deleted")


def _specs(specs) -> list[EntitySpec]:
    return list(ENTITIES.values()) if specs is None else list(specs)


def first_seen_keys(history: DataFrame, nan_is_null: bool = False) -> DataFrame:
    """Every archived key per entity with the first time it was archived:
    ``[entity, uuid, first_seen]``. Partial aggregation collapses the repeats
    of one key across snapshots before the shuffle."""
    k = match_key(F.col("uuid"), nan_is_null)
    return (history.where(k.isNotNull())
            .groupBy("entity", "uuid")
            .agg(F.min("snapshot_at").alias("first_seen")))


def _keyed(state: DataFrame, nan_is_null: bool) -> DataFrame:
    """``_k`` is the key that may match, ``_join`` the same but for rows without one, which
    get a hash of their payload so that a join spreads them over all tasks."""
    k = match_key(F.col("uuid"), nan_is_null)
    return state.withColumn("_k", k).withColumn("_join", F.coalesce(k, F.xxhash64(F.map_values("data")).cast("string")))


def _changed_and_deleted(pairs: DataFrame, by: list[str], fields: str, specs: list[EntitySpec]) -> DataFrame:
    """Log rows of baseline rows joined with their current versions: a row for each
    changed cell, or one if there is no current version.

    ``explode`` and key lookups stay inside whole-stage code generation; a
    lambda-based merge (``map_zip_with``) measured about five times slower."""
    ent, old, new = F.col("entity"), F.col("data"), F.col("_new")
    gone = F.col("_match").isNull()
    # Most rows are as they were; two comparisons spare looking up each of their cells.
    same = F.map_keys(old).eqNullSafe(F.map_keys(new)) & F.map_values(old).eqNullSafe(F.map_values(new))
    rows = pairs.where(gone | ~same).select(*by, F.when(gone, F.col("uuid")).otherwise(F.col("_uuid")).alias("uuid"), "data", "_new", gone.alias("_gone"),
                        context_of(F.when(gone, old).otherwise(new), ent, specs).alias("context"))
    gone, label = F.col("_gone"), label_of(old, ent, specs)
    if fields == "old":
        cells = rows.select("*", F.explode(F.when(gone, F.create_map(F.lit(""), label)).otherwise(old)).alias("_field", "old_value"))
    else:
        names = F.array_union(F.map_keys(old), F.map_keys(new))
        cells = rows.select("*", F.explode(F.when(gone, F.array(F.lit(""))).otherwise(names)).alias("_field")) \
            .withColumn("old_value", F.when(gone, label).otherwise(payload_get(old, F.col("_field"))))
    cells = cells.withColumn("new_value", F.when(~gone, payload_get(new, F.col("_field"))))
    return cells.where(gone | differs(F.col("old_value"), F.col("new_value"))).select(
        *by, "uuid", "context", F.when(gone, deleted_tag_of(ent, specs)).otherwise(F.col("_field")).alias("field_name"),
        "old_value", "new_value")


def diff_states(
    baseline: DataFrame,
    current: DataFrame,
    *,
    by: Sequence[str] = ("entity", "changed_at"),
    seen: DataFrame | None = None,
    seen_until: str = "changed_at",
    fields: str = "old",
    nan_is_null: bool = False,
    kinds: Iterable[str] = KINDS,
    specs: Iterable[EntitySpec] | None = None,
) -> DataFrame:
    """Log rows ``[*by, uuid, context, field_name, old_value, new_value]``.

    ``seen`` decides which current rows are new. ``None`` judges them against
    the transition's baseline. Otherwise it is ``[entity, uuid]`` (keys ever
    archived) or ``[entity, uuid, first_seen]``, in which case a key counts as
    seen for a transition whose ``seen_until`` column (``changed_at`` by
    default, or a run number) is at or after ``first_seen``.

    ``fields="old"`` compares the baseline row's fields; ``"union"`` compares
    fields present on either side, the absent side being null.
    """
    by = list(by)
    if "entity" not in by:
        raise ValueError("the grouping columns must include 'entity'")
    if fields not in ("old", "union"):
        raise ValueError(f"fields must be 'old' or 'union', not {fields!r}")
    specs = _specs(specs)
    kinds = set(kinds)
    ent = F.col("entity")

    b = _keyed(baseline.select(*by, "uuid", "data"), nan_is_null)
    n = _keyed(current.select(*by, "uuid", "data"), nan_is_null)
    parts: list[DataFrame] = []

    if "changed" in kinds:
        found = n.where(F.col("_k").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_k").alias("_match"),
                                                        F.col("uuid").alias("_uuid"), F.col("data").alias("_new"))
        same = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in by], (F.col("_join") == F.col("_match")) & F.col("_k").isNotNull())
        pairs = b.join(found, same, "left" if "deleted" in kinds else "inner")
        parts.append(_changed_and_deleted(pairs, by, fields, specs))
    elif "deleted" in kinds:
        # Without changed cells, payloads stay behind.
        gone = b.select(*by, "uuid", "_k", "_join", context_of(F.col("data"), ent, specs).alias("context"),
                        label_of(F.col("data"), ent, specs).alias("old_value"))
        keys = n.where(F.col("_k").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_k").alias("_match"))
        same = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in by], (F.col("_join") == F.col("_match")) & F.col("_k").isNotNull())
        parts.append(gone.join(keys, same, "left").where(F.col("_match").isNull()).select(
            *by, "uuid", "context", deleted_tag_of(ent, specs).alias("field_name"), "old_value", F.lit(None).cast("string").alias("new_value")))

    if "new" in kinds:
        # Only what the log needs goes through the join, which stays above the
        # union of the current tables because it is an outer one.
        fresh = n.select(*by, "uuid", "_k", "_join", context_of(F.col("data"), ent, specs).alias("context"),
                         label_of(F.col("data"), ent, specs).alias("new_value"))
        if seen is None:
            keys = b.where(F.col("_k").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_k").alias("_match")).distinct()
            known = reduce(and_, [F.col(c) == F.col(f"_{c}") for c in by])
        else:
            first = [F.min("first_seen").alias("_first")] if "first_seen" in seen.columns else []
            keys = seen.where(match_key(F.col("uuid"), nan_is_null).isNotNull()) \
                .groupBy(F.col("entity").alias("_entity"), F.col("uuid").alias("_match")).agg(*first or [F.lit(True).alias("_seen")])
            known = ent == F.col("_entity")
            if first:
                known &= F.col("_first") <= F.col(seen_until)
        fresh = fresh.join(keys, known & (F.col("_join") == F.col("_match")) & F.col("_k").isNotNull(), "left") \
            .where(F.col("_match").isNull())
        parts.append(fresh.select(*by, "uuid", "context", new_tag_of(ent, specs).alias("field_name"),
                                  F.lit(None).cast("string").alias("old_value"), "new_value"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cells_to_compare(baseline: DataFrame, current: DataFrame, by: Sequence[str], fields: str = "old",
                     specs: Iterable[EntitySpec] | None = None) -> DataFrame:
    """The cells of rows whose uuid occurs on both sides: ``[*by, uuid, field_name, is_new, context, value]``.

    They say the same as the changed cells of :func:`diff_states`, but take one row a cell and not one for
    every differing pair. :func:`compare_cells` makes the pairs."""
    by = list(by)
    old = baseline.select(*by, "uuid", F.explode("data").alias("field_name", "value"))
    names = old.select(*by, "uuid", "field_name")
    if fields == "union":
        names = names.unionByName(current.select(*by, "uuid", F.explode(F.map_keys("data")).alias("field_name")))
    names = names.distinct().groupBy(*by, "uuid").agg(F.collect_list("field_name").alias("_names"))

    def named(state: DataFrame) -> DataFrame:  # a field that a row lacks counts as null
        return state.join(names, [*by, "uuid"]).withColumn("field_name", F.explode("_names")) \
            .withColumn("value", payload_get("data", F.col("field_name")))

    if fields == "union":
        old = named(baseline)
    context = context_of(F.col("data"), F.col("entity"), _specs(specs))
    new = named(current).select(*by, "uuid", "field_name", F.lit(True).alias("is_new"), context.alias("context"), "value")
    return new.unionByName(old.select(*by, "uuid", "field_name", F.lit(False).alias("is_new"),
                                      F.lit(None).cast("array<string>").alias("context"), "value"))


def compare_cells(cells: DataFrame, by: Sequence[str], parts: int = 8) -> DataFrame:
    """Log rows ``[*by, uuid, context, field_name, old_value, new_value]`` of every differing pair of an old
    and a new cell. The new cells of a field are dealt out to ``parts`` groups, each of which meets all old ones."""
    keys = [*by, "uuid", "field_name", "_part"]
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = cells.where("is_new").select(*keys[:-1], "context", F.col("value").alias("new_value"),
                                       F.pmod(F.xxhash64("context", "value"), F.lit(parts)).cast("int").alias("_part"))
    old = cells.where("not is_new").select(*keys[:-1], F.col("value").alias("old_value"),
                                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    # The pairs are many more than the cells, so the number of tasks must not follow the size of the shuffle.
    pairs = new.repartition(n, *keys).join(old.repartition(n, *keys).hint("shuffle_hash"), keys)
    return pairs.where(differs(F.col("old_value"), F.col("new_value"))).select(
        *by, "uuid", "context", "field_name", "old_value", "new_value")


def to_log(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Order the columns as the multi-entity change log (extra columns first)."""
    return df.select(*extra, *LOG_COLUMNS)


def flatten_context(log: DataFrame, spec: EntitySpec) -> DataFrame:
    """One entity's log in its table shape: context array to named columns."""
    return log.where(F.col("entity") == spec.name).select(
        "uuid", *[F.col("context")[i].alias(c) for i, c in enumerate(spec.context)],
        "field_name", "old_value", "new_value", "changed_at")


def is_changed_cell(field_name="field_name", tags=ALL_TAGS) -> F.Column:
    """True for a changed-cell row, false for a new or deleted row event, which is
    named by one of ``tags``."""
    c = F.col(field_name) if isinstance(field_name, str) else field_name
    return ~c.isin(list(tags))
