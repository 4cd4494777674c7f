"""Queries over the tables ``documents``, ``pages`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    host_quality,
    importance_sampling,
    language_id,
    main_text,
    ngram_join,
    repeated_text,
    secret_scan,
    token_alignment,
    token_counts,
    token_files,
)
from snaptrail.session import work_root
from snaptrail.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(name: str) -> str:
    with open(tokenizer_file(name), encoding="utf-8") as f:
        return f.read()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; fingerprints show that nothing is lost."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens that documents reveal."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that stand in training documents, so that these can be left out."""
    return decontamination.find_benchmark_items(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.language(F.col("text"), language_id.language_samples(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.certain")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list where each document's ids start, with a checksum read back from them."""
    path = work_root(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and mark those that exceed a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each document by its own quality and by how often its host breaks the rules."""
    return host_quality.judge_documents(read_table(spark, data_dir, "documents")).select("doc_id", *host_quality.MEASURES)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.learn_weights(main_text.labelled_pages(pages))
    return pages.select("page_id", "url", main_text.extract_text(F.col("html"), weights).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word sequences are at least 75 % the same."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 400 bytes or more that the corpus holds more than once; a fingerprint stands for what is left."""
    return repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts with the highest chance."""
    return importance_sampling.resample(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with equal texts and the one of each group that stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def aligned_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in each document, to carry models from one vocabulary to the other."""
    return token_alignment.align_tokenizers(
        read_table(spark, data_dir, "documents"),
        *(byte_bpe.read_ranks(tokenizer_file(f)) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
