"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the
columns of `documents`, and any further ones, unchanged; the last returns the pieces of packed
training sequences. Every row counts as a document of its own, also if it has no id or
shares one. NULL texts count as empty; a table without rows gives one without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm import decontamination, packing, quality, secret_scan, simhash
from lumbung.llm.storage import stored


def text_key() -> Column:
    """Names a text where ids may be missing or repeated; rows with equal texts share every decision."""
    return F.xxhash64("text")


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the quality classifier rejects; it learns from the labels at hand."""
    described = docs.select(F.struct("*").alias("document"), quality.statistics_column(F.col("text")).alias("statistics"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.train(described.select("document.doc_id", "statistics").join(labels, "doc_id"))
    return quality.classify(described, model).where(F.col("predicted") == 1).select("document.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id, if any has one."""
    groups = simhash.near_duplicates(docs.select(text_key().alias("doc_id"), "text"), words=3, bits=3)
    first = docs.groupBy(text_key().alias("copy")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    chosen = groups.select(F.col("doc_id").alias("copy"), "component_id").distinct().join(first, "copy")
    chosen = chosen.groupBy("component_id").agg(F.min(F.struct("first", "copy")).alias("best")).select(
        "best.copy", F.col("best.first.doc_id").alias("id")
    )
    rows = docs.select(text_key().alias("own"), F.col("doc_id").alias("own_id"), F.struct("*").alias("document"))
    kept = rows.join(chosen, (F.col("own") == F.col("copy")) & F.col("own_id").eqNullSafe(F.col("id")))
    # Rows that agree in id and text are copies too.
    repeats = Window.partitionBy("own", "own_id").orderBy("own")
    return kept.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that contain an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_items(docs.select(text_key().alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaked"))
    rows = docs.select(text_key().alias("own"), F.struct("*").alias("document"))
    return rows.join(found.distinct(), F.col("own") == F.col("leaked"), "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials inside texts by a mask, and counts `n_chars` anew; every document stays."""
    forest = secret_scan.train_forest(stored(secret_scan.labelled_by_format(docs), "findings"))
    scanned = secret_scan.scan(docs.select("text", F.struct("*").alias("document")), forest)
    masked = scanned.select("document", secret_scan.redact(F.col("text"), F.col("secrets")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[changed.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into training sequences that mix the sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents`; each result is written, then read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
