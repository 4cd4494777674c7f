"""Quality rules for documents, judged together with the hosts that they come from.

Two rules reject a document by itself. Two weaker ones only count where its host
breaks them often: a host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to them, so that a host with few documents isn't judged
by chance. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.sources.store import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Weaker rules: symbols for each word, and repeated lines for each line.
MOST_SYMBOLS = 0.1
MOST_REPEATED_LINES = 0.5
# A host that breaks a weaker rule in more than this share of its documents loses those documents.
HOST_LIMIT = 0.02
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def cheap_measures(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, ``_lines`` and the counts that need no comparison of words."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_words", words(text)) \
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, BLANKS[1:], " ")) != "")) \
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        })


def repeated_words(measured: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words within a window of three that the text holds twice or more.

    Windows are compared by 64-bit hash: sorted, equal ones stand side by side."""
    n = F.size("_words")
    window = lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    same = lambda x, k: F.coalesce(F.get("_windows", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("_windows", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return measured.withColumn("_windows", windows).withColumn(
        "n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))


def weak_failures() -> dict[str, Column]:
    return {
        "symbols": F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "lines": F.col("n_dup_lines") > MOST_REPEATED_LINES * F.size("_lines"),
    }


def host_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``[_host, symbols_bad, lines_bad]``, a row for each host, null included."""
    rules = weak_failures()
    hosts = stored(cheap_measures(docs.select("text", F.col(host).alias("_host"))).groupBy("_host").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(failed).alias(rule) for rule, failed in rules.items()]), "hosts")
    rate = lambda rule: F.col(rule) / F.col("n")
    prior = hosts.agg(*[f(rate(rule)).alias(f"{rule}_{name}") for rule in rules for name, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    bad = []
    for rule in rules:
        mean, var = prior[f"{rule}_mean"] or 0.0, prior[f"{rule}_var"] or 0.0
        weight = max(mean * (1 - mean) / var - 1, 0.0) if var else 1.0  # moments of the beta distribution
        bad.append(((F.col(rule) + mean * weight) / (F.col("n") + weight) > HOST_LIMIT).alias(f"{rule}_bad"))
    return hosts.select("_host", *bad)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. Null
    and empty texts have no words. Documents without a host share one verdict. Every
    row stays, in repeated ones too; columns of ``docs`` with these names are replaced."""
    rules = weak_failures()
    own = [c for c in docs.columns if c not in MEASURES]
    judged = repeated_words(cheap_measures(docs.select(*own))) \
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))) \
        .withColumns({f"_{rule}": failed for rule, failed in rules.items()}) \
        .select(*own, *MEASURES[:-1], *[f"_{rule}" for rule in rules])
    hosts = host_verdicts(docs, host)
    failed = [F.col(f"_{rule}") & F.coalesce(f"{rule}_bad", F.lit(False)) for rule in rules]
    # One comparison over both sides of the join: Spark would move a filter on base_failed alone below
    # the measures, and compute the lists that these share once for every word.
    kept = F.greatest(*[x.cast("int") for x in (F.col("base_failed"), *failed)]) == 0
    return judged.join(hosts, judged[host].eqNullSafe(hosts["_host"]), "left") \
        .withColumn("kept", kept).select(*own, *MEASURES)


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    judged = judge_documents(docs.select("text", F.col(host).alias("_host_name"), F.struct("*").alias("_row")), "_host_name")
    return judged.where("kept").select("_row.*")
