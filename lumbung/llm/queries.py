"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.config import run_store
from lumbung.llm import (
    chat, decontamination, language_model, line_dedup, manifest, neighbours, packing, quality, repeats, secret_scan,
    simhash, token_cache, whitening,
)
from lumbung.llm.storage import scratch_path, stored

FOLDS = 5


def fold(doc_id: str, folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four folds in five."""
    docs = _documents(spark, sf_dir).select("doc_id", quality.statistics_column(F.col("text")).alias("statistics"))
    docs = stored(docs, "statistics")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(fold("doc_id", FOLDS) != 0)
    model = quality.train(docs.join(labels, "doc_id"))
    return quality.classify(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", "predicted"
    )


def find_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents by SimHash."""
    return simhash.near_duplicates(_documents(spark, sf_dir), words=3, bits=3)


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the documents, through a cache made for this run."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_cache.count_tokens(
        _documents(spark, sf_dir), tokenizer, scratch_path(spark, "token-cache"), ignores_space=True
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of the documents without passages of 50 bytes that an earlier one holds."""
    return repeats.drop_repeats(_documents(spark, sf_dir), length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def find_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of the shingles of a benchmark item."""
    return decontamination.find_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in the documents, one row per finding, with the forest's score."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    forest = secret_scan.train_forest(stored(secret_scan.labelled_by_format(docs), "findings"))
    return secret_scan.scan(docs, forest).select("doc_id", F.posexplode("secrets").alias("number", "found")).select(
        "doc_id", "number", "found.token", "found.score"
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all document pieces in training sequences that mix the sources evenly."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_documents(spark, sf_dir), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training, and describes what reads back from the result.

    Per conversation: number of turns and a digest of them, characters and digest of the
    text that counts for the loss, and the length of the formatted text.
    """
    return chat.read_back(chat.format_chats(conversations, chat.TURNS))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learnt from nine folds in ten."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    held_out = fold("doc_id", 10) == 0
    scores = language_model.score_texts(_documents(spark, sf_dir), ~held_out, tokenizer, ids=50257)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def find_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return neighbours.near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.98)


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, one row for each."""
    vectors = whitening.whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding", components=16)
    parts = F.posexplode(F.arrays_zip("whitening.whitened", "whitening.explained")).alias("at", "part")
    return vectors.select("vec_id", "whitening", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "whitening.n",
        F.expr("try_cast(whitening.deviation AS bigint)").alias("deviation"),
        "part.whitened", "part.explained", "whitening.identity_error",
    )


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of the documents without lines that an earlier one holds."""
    index = line_dedup.LineIndex(run_store(spark, "line-index"))
    kept = line_dedup.drop_repeated_lines(_documents(spark, sf_dir), index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def audit_documents(documents: DataFrame, received_text: Column) -> DataFrame:
    """Checks every document, with its text as received, against the Merkle tree of all."""
    received = [received_text if name == "text" else F.col(name) for name in DOCUMENT_FIELDS]
    return manifest.audit(documents, DOCUMENT_FIELDS, received)
