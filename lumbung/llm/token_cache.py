"""Token counts of documents, encoding each distinct content once per tokenizer version.

Counts live in a Parquet table under `cache`, keyed by a digest of the content and one
of the tokenizer file. A run joins its documents to the table, encodes what is missing,
one row for each distinct content, and appends the new counts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.encoder import encoder
from lumbung.llm.storage import stored
from lumbung.llm.text_arrays import column_bytes

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def content_digest(text: Column, ignores_space: bool) -> Column:
    """Digest of a text; null reads as empty, and runs of white space as one blank if tokens ignore it."""
    text = F.coalesce(text, F.lit(""))
    return F.sha2(F.trim(F.regexp_replace(text, r"[\t-\r ]+", " ")) if ignores_space else text, 256)


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer file, so that counts of another version are never reused."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, ignores_space: bool = False) -> DataFrame:
    """`doc_id, n_bytes, n_tokens` for each row of `docs` (`doc_id, text`; other columns are ignored).

    `tokenizer` is a file that every worker can read, `cache` a folder shared by the
    cluster, made on first use. Set `ignores_space` for vocabularies that drop white
    space. Null texts count as empty; repeated rows and null ids keep their rows.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    content = content_digest(F.col("text"), ignores_space)
    sizes = stored(
        docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), content.alias("content")),
        "contents",
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = (
        sizes.groupBy("content").agg(F.min("doc_id").alias("first"))
        .join(known, "content", "left_anti")
        .withColumnRenamed("content", "wanted")
    )
    texts = docs.select("doc_id", content.alias("content"), "text").join(
        missing, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first")), "left_semi"
    )

    def encode(batches):
        for batch in batches:
            ids = encoder(tokenizer).ids(column_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(list(map(len, ids)), pa.int64())], ["content", "n_tokens"]
            )

    new = texts.select("content", "text").mapInArrow(encode, "content string, n_tokens long")
    new.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")).select(
        "content", F.lit(version).alias("tokenizer"), "n_tokens"
    ).write.mode("append").parquet(cache)
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
