"""Training-data queries: each takes (spark, tables folder) and covers the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm import (context_model, language_mixture, licenses, merkle_manifest, passage_dedup, personal_data, rank_bpe, repetition,
                          shingle_join, template_leaks, token_alignment, training_order, unsplit_bpe)
from feedyard.session import new_run_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the quality rules keep it."""
    return repetition.with_verdict(repetition.repetition_features(_documents(spark, tables_dir)))


def language_mixture_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the labelled documents outside a held-out fifth."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_mixture.learn(docs.where(~held_out))
    found = language_mixture.predict(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when every 100-byte string stays only where it starts first."""
    cut = passage_dedup.remove_repeats(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with exchanged numbers, names or units."""
    return template_leaks.find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token shards in training order; one row for each sequence with its place."""
    ranks = rank_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    folder = new_run_dir(spark, "training-order")
    return training_order.write_training_order(_documents(spark, tables_dir), folder, ranks, key=20240229)


def context_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document by models learnt from six sevenths of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return context_model.score_texts(docs, docs.where(~held_out), {"doc_id": F.col("doc_id"), "held_out": held_out})


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, notices and tags in each document."""
    return licenses.scan_licenses(_documents(spark, tables_dir))


def similar_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return shingle_join.similar_groups(_documents(spark, tables_dir), width=4, percent=85)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of their decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = unsplit_bpe.encode_texts(_documents(spark, tables_dir), tokenizer)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the plain patterns' spans, all spans."""
    found = personal_data.personal_data(_documents(spark, tables_dir))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def token_alignment_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens in two tokenizers: counts, a digest of the aligned groups, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks = rank_bpe.load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        aligned = token_alignment.align_texts(_documents(spark, tables_dir), ranks, file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = token_alignment.with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle tree over the table, and whether a changed character count shows."""
    docs = _documents(spark, tables_dir)

    def leaf(n_chars):
        return merkle_manifest.record_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("digest"),
                         F.when(tampered, leaf(F.col("n_chars") + 1)).alias("changed"))
    proofs = merkle_manifest.merkle_proofs(leaves, "lang", ["doc_id"], ["doc_id", "digest", "changed"])
    folded = merkle_manifest.folded_root(F.coalesce("changed", "digest"), F.col("path"))
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", merkle_manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
