"""Scores documents with a language model and a word-frequency base, both learnt from the corpus.

Every training document gives its token counts and all its training windows. Tasks
train the attention model on their own windows from common parameters, which are then
averaged, for a few rounds. Word counts stay in a table: the commonest words, a bounded
number, are broadcast, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.attention import CONTEXT, Trainer, Vocabulary, start, text_scores
from lumbung.llm.encoder import encoder
from lumbung.llm.storage import stored
from lumbung.llm.text_arrays import WordBlock, blocks, column_bytes
from lumbung.llm.workers import lean

COMMON_WORDS = 1 << 17
BATCH = 64


def canonical(text: bytes) -> bytes:
    """The words of a text, A-Z in lower case, with single blanks between."""
    return b" ".join(text.lower().split())


def _averaged(parts: DataFrame) -> tuple[np.ndarray, float]:
    """Weighted mean of the float vectors in `vector` with `weight`, and the sum of weights.

    Sums within groups first, so the driver gets about the square root of the rows.
    """

    def add(batches):
        total, weight = None, 0.0
        for batch in batches:
            for vector, share in zip(batch.column("vector").to_pylist(), batch.column("weight").to_pylist()):
                row = np.frombuffer(vector, np.float64) * share
                total, weight = (row if total is None else total + row), weight + share
        if total is not None:
            yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()], "weight": [weight]})

    parts = stored(parts, "vectors")
    groups = max(1, int(parts.count() ** 0.5))
    total, weight = 0.0, 0.0
    for row in parts.repartition(groups).mapInArrow(add, "vector binary, weight double").toLocalIterator():
        total, weight = total + np.frombuffer(row["vector"], np.float64), weight + row["weight"]
    return total / max(weight, 1e-9), weight


def _flat(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([model[name].reshape(-1) for name in sorted(model)]).astype(np.float64)


def _shaped(vector: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name in sorted(like):
        size = like[name].size
        out[name] = vector[at : at + size].reshape(like[name].shape).astype(np.float32)
        at += size
    return out


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The windows of all rows, joined up to each row of weight 1."""
    rows = []
    for batch in batches:
        for raw, last in zip(batch.column("windows"), batch.column("weight").to_pylist()):
            rows.append(np.frombuffer(raw.as_py(), np.uint32).reshape(-1, CONTEXT + 1))
            if last:
                yield np.concatenate(rows)
                rows = []
    if rows:
        yield np.concatenate(rows)


def train_model(docs: DataFrame, tokenizer: str, ids: int, rounds: int = 2) -> tuple[dict[str, np.ndarray], Vocabulary]:
    """Trains on all rows of `docs` (`text`): frequencies and attention from every token.

    `ids` is the size of the vocabulary; its last id marks where a text ends.
    """
    end = ids - 1

    def prepare(batches):
        # One row of counts per task, and a row for every few windows: readers hold thousands of rows at once.
        # The last row of windows that are shuffled together has weight 1.
        counts = np.zeros(ids)
        for batch in batches:
            texts = [canonical(text) for text in column_bytes(batch.column("text"))]
            for a, b in blocks(texts, 2 << 20):
                encoded = encoder(tokenizer).ids(texts[a:b])
                stream = np.concatenate([part for row in encoded for part in (row, [end])]).astype(np.int64)
                counts += np.bincount(stream, minlength=ids)
                # Each token is the target of a window; the last one goes on with the first text.
                at = np.arange(0, len(stream), CONTEXT)[:, None] + np.arange(-1, CONTEXT)
                windows = stream.astype(np.uint32).take(at, mode="wrap")
                rows = [windows[a : a + BATCH].tobytes() for a in range(0, len(windows), BATCH)]
                yield pa.RecordBatch.from_pydict({"vector": pa.nulls(len(rows), pa.binary()), "weight": [0.0] * (len(rows) - 1) + [1.0], "windows": rows})
        if counts.any():
            yield pa.RecordBatch.from_pydict({"vector": [counts.tobytes()], "weight": [1.0], "windows": pa.nulls(1, pa.binary())})

    prepared = stored(
        docs.select("text").mapInArrow(lean(prepare), "vector binary, weight double, windows binary"), "windows"
    )
    mean, weight = _averaged(prepared.where("vector IS NOT NULL").select("vector", "weight"))
    words = Vocabulary.of(mean * weight if weight else np.ones(ids))
    model = start(len(words.first))
    for number in range(rounds if weight else 0):
        shared = docs.sparkSession.sparkContext.broadcast((model, words))

        def learn(batches, shared=shared, number=number):
            first, known = shared.value
            trainer, draw = Trainer(first, 1.2e-2 / (1 + 2 * number)), np.random.default_rng([number, TaskContext.get().partitionId()])
            for windows in _gathered(batches):
                order = draw.permutation(len(windows))
                for a in range(0, len(windows), BATCH):
                    part = windows[order[a : a + BATCH]].astype(np.int64)
                    trainer.step(known, part[:, :-1], part[:, 1:])
            if trainer.steps:
                yield pa.RecordBatch.from_pydict({"vector": [_flat(trainer.model).tobytes()], "weight": [float(trainer.steps)]})

        mean, steps = _averaged(
            prepared.where("windows IS NOT NULL").select("windows", "weight").mapInArrow(lean(learn), "vector binary, weight double")
        )
        model = _shaped(mean, model) if steps else model
    return model, words


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, WordBlock]]:
    for batch in batches:
        texts = column_bytes(batch.column("text"))
        for a, b in blocks(texts):
            yield batch, a, b, WordBlock(texts[a:b])


def count_words(docs: DataFrame) -> DataFrame:
    """`word, n` over all texts: the hash of each distinct word and how often it occurs."""

    def count(batches):
        for _, _, _, block in _hashed(batches):
            words, n = np.unique(block.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(lean(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learning: Column, tokenizer: str, ids: int) -> DataFrame:
    """Scores each row of `docs` (`doc_id, text`) with what the rows that meet `learning` teach.

    Tokens are words (A-Z in lower case) and one end per text. Returns `doc_id, n_tokens,
    n_known` (tokens that training texts hold), `train_tokens`, `base_score` (log10, from
    token frequencies with 0.1 added) and `score` (log10 probability by the model). Null
    texts are empty and consist of their end. Without training texts frequencies are even.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learning, F.lit(False)).alias("learning"))
    taught = docs.where("learning")
    words = stored(count_words(taught), "words")
    ends = taught.count()
    known, occurring = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = known + (ends > 0), occurring + ends
    below = tokens + 0.1 * (distinct + 1)
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    common = common.iloc[common["word"].to_numpy(np.int64).view(np.uint64).argsort()]
    model, vocabulary = train_model(taught, tokenizer, ids)
    shared = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.float64), model, vocabulary))
    end_score = float(np.log10((ends + 0.1) / below))

    def score(batches):
        keys, counts, model, vocabulary = shared.value
        partition, row = TaskContext.get().partitionId(), 0
        for batch, a, b, block in _hashed(batches):
            size = b - a
            at = np.minimum(np.searchsorted(keys, block.hashes), max(len(keys) - 1, 0))
            found = keys[at] == block.hashes if len(keys) else np.zeros(len(block.hashes), bool)
            base = np.bincount(block.document[found], np.log10((counts[at[found]] + 0.1) / below), minlength=size)
            rare, edges = block.hashes[~found].view(np.int64), np.searchsorted(block.document[~found], np.arange(size + 1))
            texts = [canonical(text) for text in column_bytes(batch.column("text").slice(a, size))]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array((partition << 40) + row + np.arange(size)),
                "doc_id": batch.column("doc_id").slice(a, size),
                "n_tokens": pa.array(np.bincount(block.document, minlength=size) + 1),
                "n_common": pa.array(np.bincount(block.document[found], minlength=size) + int(ends > 0)),
                "base": pa.array(base + end_score),
                "score": pa.array(text_scores(model, vocabulary, encoder(tokenizer).ids(texts), ids - 1)),
                "rare": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rare)),
            })
            row += size

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        lean(score), "row long, doc_id long, n_tokens long, n_common long, base double, score double, rare array<long>"
    ), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / below)).alias("rare_base"),
    )
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score",
    )
