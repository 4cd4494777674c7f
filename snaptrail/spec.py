"""Entity specifications and the table schemas derived from them.

An :class:`EntitySpec` is everything the change-capture operators need to know
about one keyed table: its columns, the column the diff matches rows on, the
optional primary key, the context columns copied into every log row, the label
column and the two row-event tags. Nothing else in the library knows about a
particular business entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class EntitySpec:
    name: str
    columns: tuple[str, ...]
    context: tuple[str, ...]
    label: str
    new_tag: str
    deleted_tag: str
    key: str = "uuid"
    primary_key: str | None = None
    batch_size: int | None = None
    main_table: str = ""
    log_table: str = ""

    def __post_init__(self):
        if not self.main_table:
            object.__setattr__(self, "main_table", f"{self.name}_main")
        missing = [c for c in (self.key, self.label, *self.context) if c not in self.columns]
        if missing:
            raise ValueError(f"{self.name}: columns {missing} are not in the spec")

    @property
    def history_table(self) -> str:
        return f"{self.main_table}_history"

    @property
    def tags(self) -> tuple[str, str]:
        return (self.new_tag, self.deleted_tag)

    def main_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def log_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("uuid", T.StringType(), True)]
            + [T.StructField(c, T.StringType(), True) for c in self.context]
            + [
                T.StructField("field_name", T.StringType(), True),
                T.StructField("old_value", T.StringType(), True),
                T.StructField("new_value", T.StringType(), True),
                T.StructField("changed_at", T.TimestampNTZType(), True),
            ]
        )

    def with_columns(self, columns) -> "EntitySpec":
        """The same entity with another column list (a schema change)."""
        return EntitySpec(
            self.name, tuple(columns), self.context, self.label, self.new_tag,
            self.deleted_tag, self.key, self.primary_key, self.batch_size,
            self.main_table, self.log_table,
        )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_at", T.TimestampNTZType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("data", T.MapType(T.StringType(), T.StringType(), True), True),
    ]
)

# The entity-tagged forms used when several entities share one DataFrame.
ENTITY_HISTORY_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType(), True)] + HISTORY_SCHEMA.fields
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("context", T.ArrayType(T.StringType(), True), True),
        T.StructField("field_name", T.StringType(), True),
        T.StructField("old_value", T.StringType(), True),
        T.StructField("new_value", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
