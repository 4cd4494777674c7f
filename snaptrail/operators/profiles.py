"""What centers do and use: profiles from all main tables, and when each software was in use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import payload_get
from ..functions.text import collapse_case_space
from .snapshots import _numbered_states

ACCOUNT, CENTER = "account_global_legal_name", "cn_unique_key"


def center_profiles(mains: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each center: ``[cn_unique_key, center_name, account_global_legal_name, industries,
    functions, services, software, contacts]``.

    Lists hold each distinct value once, in order, and are empty without a match. A contact
    belongs to a center if it names both its account and its center. Each list is gathered
    by its own key first, so an account with many centers costs one row."""
    def values(table: str, column: str, kind: str) -> DataFrame:
        return mains[table].where(F.col(column).isNotNull()).select(CENTER, F.lit(kind).alias("kind"), F.col(column).alias("value"))

    found = values("functions", "function_name", "functions").unionByName(values("services", "primary_service", "services")) \
        .unionByName(values("services", "software_in_use", "software")).unionByName(values("tech", "software_in_use", "software"))
    listed = lambda kind: F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).alias(kind)
    by_center = found.where(F.col(CENTER).isNotNull()).distinct().groupBy(CENTER).agg(*map(listed, ("functions", "services", "software")))
    by_account = mains["accounts"].groupBy(ACCOUNT).agg(F.sort_array(F.collect_set("account_hq_industry")).alias("industries"))
    fields = {"name": "prospect_full_name", "title": "prospect_title", "email": "prospect_email"}
    people = mains["prospects"].where(F.coalesce(*fields.values()).isNotNull()) \
        .groupBy(ACCOUNT, "center_name").agg(F.sort_array(F.collect_set(F.struct(*[F.col(c).alias(n) for n, c in fields.items()]))).alias("contacts"))
    profile = mains["centers"].select(CENTER, "center_name", ACCOUNT) \
        .join(by_center, CENTER, "left").join(by_account, ACCOUNT, "left").join(people, [ACCOUNT, "center_name"], "left")
    lists = [F.coalesce(c, F.array().cast(profile.schema[c].dataType)).alias(c) for c in ("industries", "functions", "services", "software", "contacts")]
    return profile.select(CENTER, "center_name", ACCOUNT, *lists)


def software_periods(history: DataFrame, mains: DataFrame) -> DataFrame:
    """``[cn_unique_key, software, used_from, used_to]``: unbroken runs of states in which a center uses a software.

    ``used_from`` is null if it was in use from the first snapshot on, ``used_to`` if it still is.
    Letter case and outer white space don't matter; rows without a center or software are left out."""
    tech = F.col("entity") == "tech"
    rows, states = _numbered_states(history.where(tech), mains.where(tech))
    text = lambda name: F.nullif(F.nullif(collapse_case_space(payload_get("data", name)), F.lit("")), F.lit("nan"))
    uses = rows.select("idx", text(CENTER).alias(CENTER), text("software_in_use").alias("software")).dropna().distinct()
    order = Window.partitionBy(CENTER, "software").orderBy("idx")
    # Within an unbroken run, the state's number and its rank grow together.
    runs = uses.withColumn("run", F.col("idx") - F.row_number().over(order)).groupBy(CENTER, "software", "run").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    return runs.join(states.select(F.col("idx").alias("first"), F.col("valid_from").alias("used_from")), "first") \
        .join(states.select(F.col("idx").alias("last"), F.col("valid_to").alias("used_to")), "last").select(CENTER, "software", "used_from", "used_to")
