"""Data-quality checks over main tables: keys, repeats, references, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_case_space
from ..sources.store import stored
from .components import connected_components
from .snapshots import canonical


def key_violations(df: DataFrame, group: Sequence[str], key: str | Sequence[str]) -> DataFrame:
    """Key values that are null (any part) or occur in two or more rows, with
    their row counts. Partial aggregation keeps a hot key to one row per task
    before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counts = df.groupBy(*group, *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | any_null)


def repeated_uuids(states: DataFrame) -> DataFrame:
    """Non-null uuids held by two or more rows of a table, with the number of
    distinct rows among them (null equal to null). Input ``[entity, uuid, data]``."""
    variants = (states.where(F.col("uuid").isNotNull())
                .groupBy("entity", "uuid", canonical().alias("_row")).agg(F.count(F.lit(1)).alias("_n")))
    return (variants.groupBy("entity", "uuid")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_rows") > 1))


def orphan_refs(refs: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` in ``refs [entity, key]`` that equal no value
    in ``targets [key]`` (exact text), with row counts. Each side is
    aggregated to distinct values before the anti-join."""
    counts = refs.where(F.col(key).isNotNull()).groupBy("entity", key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(targets.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti") \
        .select("entity", key, "n_rows")


def orphan_account_names(refs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orphan account names plus whether an account name equals them after
    trimming outer white space and lowercasing both."""
    k = "account_global_legal_name"
    orphans = orphan_refs(refs, accounts, k)
    near = (accounts.where(F.col(k).isNotNull()).select(collapse_case_space(F.col(k)).alias("_norm"))
            .distinct().withColumn("near_match", F.lit(True)))
    return (orphans.withColumn("_norm", collapse_case_space(F.col(k)))
            .join(near, "_norm", "left")
            .select("entity", k, "n_rows", F.coalesce("near_match", F.lit(False)).alias("near_match")))


def account_coverage(accounts: DataFrame, centers: DataFrame, functions: DataFrame, services: DataFrame,
                     tech: DataFrame, prospects: DataFrame) -> DataFrame:
    """Per account name: centers, and function, service, tech and prospect
    rows under it. Every child table is counted per key before it is joined,
    so an account owning a large share of rows costs one row per key."""
    k = "account_global_legal_name"
    names = accounts.where(F.col(k).isNotNull()).select(k).distinct()

    def per_name(df: DataFrame, alias: str) -> DataFrame:
        return df.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(alias))

    center_keys = centers.where(F.col(k).isNotNull() & F.col("cn_unique_key").isNotNull()) \
        .select(k, "cn_unique_key").distinct()
    fn_per_key = functions.where(F.col("cn_unique_key").isNotNull()).groupBy("cn_unique_key").agg(
        F.count(F.lit(1)).alias("_n"))
    n_functions = center_keys.join(fn_per_key, "cn_unique_key").groupBy(k).agg(
        F.sum("_n").cast("bigint").alias("n_functions"))
    out = names
    for part in (per_name(centers, "n_centers"), n_functions, per_name(services, "n_services"),
                 per_name(tech, "n_tech"), per_name(prospects, "n_prospects")):
        out = out.join(part, k, "left")
    cols = ("n_centers", "n_functions", "n_services", "n_tech", "n_prospects")
    return out.select(k, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def value_cardinality(states: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per entity and column: estimated distinct non-null values and exact null count."""
    cells = states.select("entity", F.explode("data").alias("column_name", "value"))
    return cells.groupBy("entity", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"))


# Legal-form words ignored when comparing company names (lowercase, without dots).
LEGAL_SUFFIXES = (
    "limited", "ltd", "llc", "llp", "inc", "incorporated", "corp", "corporation", "co",
    "company", "plc", "pvt", "private", "sa", "ag", "gmbh", "bv", "nv", "srl", "spa", "kk",
)


def name_key(name: F.Column) -> F.Column:
    """Comparison key of a company name: abbreviations without their dots ("S.A." is
    "SA"), other punctuation to space, legal-form words
    dropped, white space collapsed and doubled letters written once ("Widgetts" is
    "Widgets"). A name of legal-form words alone keeps them; one without any letter
    or digit has no key. Other single letters count, because they tell real companies
    apart. Callers compare keys case- and accent-insensitively through the
    ``UNICODE_CI_AI`` collation."""
    plain = F.regexp_replace(F.lower(name), r"(?<=(?<![\p{L}\p{M}\p{N}])\p{L})\.(?=\p{L}(?![\p{L}\p{M}\p{N}]))", "")
    words = F.filter(F.split(F.regexp_replace(plain, r"[^\p{L}\p{M}\p{N}]+", " "), " "), lambda w: w != "")
    kept = F.filter(words, lambda w: ~w.isin(list(LEGAL_SUFFIXES)))
    key = F.array_join(F.when(F.size(kept) > 0, kept).otherwise(words), " ")
    return F.nullif(F.regexp_replace(key, r"(\p{L})\1+", "$1"), F.lit(""))


# A word of so many letters may have one slip of the keyboard; in shorter ones it makes another name.
SLIP_LETTERS = 7


def companies_of(names: DataFrame) -> DataFrame:
    """``[name, company]``: the distinct names of ``[name]`` with a key that names of one company share.

    Names are alike if their comparison keys are equal, also after one letter is left out of a
    long word of either: so a letter may be missing, added, wrong or swapped with the next.
    Every key is listed under each of its spellings with a letter less, and meets the least key
    there, so names are never compared in pairs. Names without a letter or digit have no company."""
    keyed = names.select("name", name_key(F.col("name")).alias("key")).distinct().where(F.col("key").isNotNull()) \
        .withColumn("folded", F.expr("collate(key, 'UNICODE_CI_AI')"))
    keys = stored(keyed.groupBy("folded").agg(F.min("key").alias("key")).select("key"), "company-keys")
    words = F.split("key", " ")
    drop = lambda w, i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))
    shorter = lambda w, n: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.array_join(F.concat(
        F.slice(words, F.lit(1), n), F.array(drop(w, i)), F.slice(words, n + 2, F.size(words))), " "))
    long = lambda w: w.rlike(rf"\A[\p{{L}}\p{{M}}]{{{SLIP_LETTERS},}}\z")
    spellings = F.flatten(F.transform(words, lambda w, n: F.when(long(w), shorter(w, n)).otherwise(F.array().cast("array<string>"))))
    listed = keys.select("key", F.explode(F.array_append(spellings, F.col("key"))).alias("spelling")) \
        .withColumn("spelling", F.expr("collate(spelling, 'UNICODE_CI_AI')"))
    least = listed.groupBy("spelling").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(listed.join(least, "spelling"), F.col("key"), F.col("least"))
    named = keys.join(groups, F.col("key") == F.col("node"), "left").select(
        F.expr("collate(key, 'UNICODE_CI_AI')").alias("folded"), F.coalesce("component", "key").alias("company"))
    return keyed.join(named, "folded").select("name", "company")


def near_duplicate_names(df: DataFrame, name_col: str) -> DataFrame:
    """Names of companies that are spelled in two or more ways:
    ``[group_key, name, n_rows, n_uuids, in_main]``."""
    per_name = df.where(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("uuid").alias("n_uuids"),
        F.max(F.col("in_main").cast("int")).cast("boolean").alias("in_main"))
    found = stored(companies_of(per_name), "companies")
    several = found.groupBy("company").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("company")
    return per_name.join(found.join(several, "company"), "name").select(F.col("company").alias("group_key"), "name", "n_rows", "n_uuids", "in_main")


def lead_companies(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """``[lead_id, company_name, first_lead_id, account_uuid]``: for each of ``leads [lead_id, company_name]``
    the first lead of the same company and, if the company is an account already, the least uuid of
    ``accounts [uuid, name]`` that bear its name. Both are null for a lead without a usable name."""
    named = leads.select("lead_id", F.col("company_name").alias("name"))
    found = stored(companies_of(named.select("name").unionByName(accounts.select("name"))), "companies")
    per_name = named.groupBy("name").agg(F.min("lead_id").alias("first_lead_id")).join(found, "name")
    first = per_name.groupBy("company").agg(F.min("first_lead_id").alias("first_lead_id"))
    known = accounts.join(found, "name").groupBy("company").agg(F.min("uuid").alias("account_uuid"))
    answers = found.join(first, "company").join(known, "company", "left").drop("company")
    return named.join(answers, "name", "left").select("lead_id", F.col("name").alias("company_name"), "first_lead_id", "account_uuid")
