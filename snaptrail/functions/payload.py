"""Column expressions over archived rows.

An archived row ("payload") is a ``map<string,string>`` from column name to
text value with null values kept, so a snapshot survives changes to the table's
columns. Every helper here returns a JVM-side ``Column``; none needs a UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import EntitySpec


def row_to_payload(columns: Iterable[str]) -> Column:
    """Pack the named columns into a map, the key column and nulls included."""
    cols = list(columns)
    if not cols:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]),
        F.array(*[F.col(c).cast("string") for c in cols]),
    )


def payload_get(payload: Column | str, name: Column | str) -> Column:
    """A field as text by constant or per-row name; null if absent or null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    k = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(p, k)


def run_timestamp(ts) -> Column:
    """One fixed ``timestamp_ntz`` literal for everything a run writes. Built
    from text, so neither the Python nor the session time zone shifts it."""
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def differs(old: Column, new: Column) -> Column:
    """True when two values differ; null equals null and differs from any text."""
    return ~old.eqNullSafe(new)


def match_key(uuid: Column, nan_is_null: bool = False) -> Column:
    """The value rows are matched on: the uuid, with the legacy text ``nan``
    optionally read as a missing key (which never matches)."""
    if not nan_is_null:
        return uuid
    return F.when(uuid == F.lit("nan"), F.lit(None).cast("string")).otherwise(uuid)


def by_entity(entity: Column, specs: Iterable[EntitySpec], fn: Callable[[EntitySpec], Column]) -> Column:
    """A CASE over the entity name, so one plan serves rows of several entities."""
    expr = None
    for s in specs:
        expr = (F.when(entity == F.lit(s.name), fn(s)) if expr is None
                else expr.when(entity == F.lit(s.name), fn(s)))
    return expr


def context_of(data: Column, entity: Column, specs) -> Column:
    return by_entity(entity, specs, lambda s: F.array(*[payload_get(data, c) for c in s.context]))


def label_of(data: Column, entity: Column, specs) -> Column:
    return by_entity(entity, specs, lambda s: payload_get(data, s.label))


def new_tag_of(entity: Column, specs) -> Column:
    return by_entity(entity, specs, lambda s: F.lit(s.new_tag))


def deleted_tag_of(entity: Column, specs) -> Column:
    return by_entity(entity, specs, lambda s: F.lit(s.deleted_tag))
