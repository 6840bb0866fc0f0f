"""Packs token streams of several sources into fixed windows at target proportions.

Sources are queues served by deficit round-robin. In every round a queue earns its
share of one window; it spends what it has earned in grains, and carries the rest to
the next round. What a queue has been served after r rounds follows from r alone, so
each document finds its place in the global stream without waiting for others: only
the totals of each queue and input partition are shared. The stream is then cut into
windows, all of them full but the last.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.encoder import encoder
from lumbung.llm.storage import stored
from lumbung.llm.text_arrays import blocks, column_bytes
from lumbung.llm.workers import lean

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Rounds:
    """Schedule of the queues: `totals` tokens each, `shares` of every window."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, window: int, grain: int):
        self.totals, self.grain = totals, grain
        self.rate = window * shares / shares.sum() / grain

    def served(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has been served before round `rounds`."""
        earned = np.floor(rounds * self.rate[queue]).astype(np.int64) * self.grain
        return np.minimum(earned, self.totals[queue])

    def round_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round that serves a token of a queue."""
        found = np.floor((token // self.grain) / self.rate[queue]).astype(np.int64)
        while (early := self.served(queue, found + 1) <= token).any():
            found += early
        while (late := self.served(queue, found) > token).any():
            found -= late
        return found

    def position(self, queue: np.ndarray, rounds: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Place of a token in the stream of all queues."""
        place = token - self.served(queue, rounds)
        for other in range(len(self.totals)):
            each = np.full(len(rounds), other)
            place += self.served(each, rounds + (other < queue))
        return place


def cut_pieces(schedule: Rounds, queue: np.ndarray, first: np.ndarray, length: np.ndarray, window: int):
    """Cuts runs of queue tokens where the round or the window changes.

    Returns for each piece: the number of its run, its start there, its length, and its
    place in the global stream.
    """
    low, high = schedule.round_of(queue, first), schedule.round_of(queue, first + length - 1)
    count = high - low + 1
    run = np.repeat(np.arange(len(queue)), count)
    rounds = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    start = np.maximum(schedule.served(queue[run], rounds), first[run])
    end = np.minimum(schedule.served(queue[run], rounds + 1), (first + length)[run])
    some = end > start
    run, rounds, start, end = run[some], rounds[some], start[some], end[some]
    place = schedule.position(queue[run], rounds, start)
    count = (place + end - start - 1) // window - place // window + 1
    part = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    run, start, end, place = (np.repeat(x, count) for x in (run, start, end, place))
    from_ = np.where(part > 0, (place // window + part) * window, place)
    to = np.minimum(place + end - start, (from_ // window + 1) * window)
    return run, start - first[run] + from_ - place, to - from_, from_


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 2048,
    end_id: int = 1,
    grain: int = 256,
    targets: Mapping[str, float] | None = None,
    queues: int = 256,
) -> DataFrame:
    """Pieces of all documents, placed in sequences of `window` tokens.

    Takes `doc_id, text, source` and ignores other columns. A document is its token ids
    and then `end_id`; null texts are empty, so every row yields at least that id. Rows
    of one source form a queue; a null source counts as the empty name, and a source
    with a target has a queue of its own, and so have the largest others, up to `queues` - 1 in
    all; the rest share one. `targets` gives a share of each window by source (missing or
    not positive: as if absent from `targets`, its part of all tokens); without it windows follow the corpus.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `ids`
    (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id`, and `offset` in the
    sequence. Only the last sequence may be short.
    """
    spark = docs.sparkSession
    source = F.coalesce("source", F.lit(""))
    wanted = sorted(name for name, share in (targets or {}).items() if share > 0)
    if len(wanted) > queues - 1:
        raise ValueError(f"{len(wanted)} sources have targets, but there are only {queues - 1} queues for them")
    others = docs.where(~source.isin(wanted)) if wanted else docs
    largest = others.groupBy(source.alias("name")).count().orderBy(F.desc("count"), "name").limit(queues - 1 - len(wanted))
    names = sorted(wanted + [row["name"] for row in largest.collect()])
    queue = F.coalesce(F.array_position(F.array(*map(F.lit, names)), source), F.lit(0)) if names else F.lit(0)

    def encode(batches):
        block, served = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            texts, queues_ = column_bytes(batch.column("text")), batch.column("queue").to_pylist()
            for a, b in blocks(texts, 4 << 20):
                ids = [np.append(row, np.uint32(end_id)) for row in encoder(tokenizer).ids(texts[a:b])]
                before = []
                for name, row in zip(queues_[a:b], ids):
                    before.append(served[name])
                    served[name] += len(row)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "queue": batch.column("queue").slice(a, b - a),
                    "block": pa.array([block] * (b - a), pa.int64()),
                    "before": pa.array(before, pa.int64()),
                    "doc_tokens": pa.array(list(map(len, ids)), pa.int64()),
                    "ids": pa.array([row.tobytes() for row in ids], pa.binary()),
                })

    tokens = stored(
        docs.select(F.col("doc_id").cast("long"), queue.cast("long").alias("queue"), "text").mapInArrow(
            lean(encode), "doc_id long, queue long, block long, before long, doc_tokens long, ids binary"
        ),
        "tokens",
    )
    parts = tokens.groupBy("queue", "block").agg(F.sum("doc_tokens").alias("part"))
    earlier = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("queue", "block", F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("first"))
    totals = np.zeros(len(names) + 1, np.int64)
    for row in parts.groupBy("queue").agg(F.sum("part").alias("total")).collect():
        totals[row["queue"]] = row["total"]
    shares = np.maximum(totals / max(totals.sum(), 1), 1e-12)
    for i, name in enumerate(names, 1):
        if (targets or {}).get(name, 0) > 0:
            shares[i] = targets[name]
    schedule = Rounds(totals, shares, window, grain)

    def place(batches):
        for batch in batches:
            column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("queue", "before", "first", "doc_tokens")}
            ids, doc_ids = batch.column("ids"), batch.column("doc_id")
            for a in range(0, batch.num_rows, 512):
                part = slice(a, a + 512)
                run, start, length, at = cut_pieces(
                    schedule, column["queue"][part], (column["before"] + column["first"])[part], column["doc_tokens"][part], window
                )
                raw = [value.as_buffer() for value in ids[part]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids[part].take(pa.array(run)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids": pa.array([raw[r][4 * s : 4 * (s + n)].to_pybytes() for r, s, n in zip(run.tolist(), start.tolist(), length.tolist())], pa.binary()),
                    "doc_tokens": pa.array(column["doc_tokens"][part][run]),
                    "sequence_id": pa.array(at // window),
                    "offset": pa.array(at % window),
                })

    return tokens.join(starts, ["queue", "block"]).select(
        "doc_id", "queue", "before", "first", "doc_tokens", "ids"
    ).mapInArrow(lean(place), PIECES)
