"""Finds benchmark items inside documents: MinHash containment search by size of item.

An item's sketch is the set of its smallest shingle hashes. A document that holds a
share t of the item's n shingles misses at most (1 - t) n of them, so a sketch of more
than that many minima always meets the document. Items are partitioned by size, and each
partition has the sketch length that its largest size needs: no item is missed, however
long the document around it. Documents that meet a sketch are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.text_arrays import WordBlock, blocks, column_bytes

ITEM_SHINGLES = 1 << 21
MATCHES = "doc_id long, item_id long, shared long, item_shingles long, containment double"


class ItemIndex:
    """Shingles of some items, and their sketches sorted by hash."""

    def __init__(self, items: list[tuple[int, np.ndarray]], threshold: float):
        self.items = items
        hashes, owners = [], []
        for number, (_, shingles) in enumerate(items):
            largest = (1 << len(shingles).bit_length()) - 1
            minima = np.sort(shingles)[: int((1 - threshold) * largest + 1e-9) + 1]
            hashes.append(minima)
            owners.append(np.full(len(minima), number))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        self.seen = np.zeros(1 << 16, bool)
        self.seen[(self.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def candidates(self, shingles: np.ndarray, document: np.ndarray) -> list[tuple[int, int]]:
        """Distinct (text, item) numbers of texts that hold one of an item's minima."""
        maybe = self.seen[(shingles & np.uint64(0xFFFF)).astype(np.int64)]
        shingles, document = shingles[maybe], document[maybe]
        low, high = np.searchsorted(self.hashes, shingles), np.searchsorted(self.hashes, shingles, side="right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        return sorted(set(zip(np.repeat(document, count).tolist(), self.owners[at].tolist())))


def item_blocks(items: DataFrame, words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Distinct shingles of the items that have any, in blocks of bounded size."""

    def shingle(batches):
        for batch in batches:
            texts = column_bytes(batch.column("text"))
            rows = [np.unique(WordBlock([text]).shingles(words)[0]).view(np.int64) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(rows, pa.list_(pa.int64()))], ["item_id", "shingles"]
            )

    held, size = [], 0
    rows = items.select(F.col("item_id").cast("long"), "text").mapInArrow(shingle, "item_id long, shingles array<long>")
    for row in rows.where(F.size("shingles") > 0).toLocalIterator():
        held.append((row["item_id"], np.array(row["shingles"], np.int64).view(np.uint64)))
        size += len(row["shingles"])
        if size >= ITEM_SHINGLES:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of `docs` (`doc_id, text`) and `items` (`item_id, text`) with containment >= `threshold`.

    Containment is the share of the item's distinct shingles of `words` words (A-Z in
    lower case, split at white space) that the document holds. Texts with fewer words, null
    and empty ones have no shingles and match nothing. Repeated rows match each for itself.
    Items are a query set: they pass over the documents in blocks of bounded size.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for block in item_blocks(items, words):
        index = spark.sparkContext.broadcast(ItemIndex(block, threshold))

        def search(batches, index=index):
            for batch in batches:
                rows = []
                texts, ids = column_bytes(batch.column("text")), batch.column("doc_id").to_pylist()
                for a, b in blocks(texts):
                    shingles, document = WordBlock(texts[a:b]).shingles(words)
                    edges = np.searchsorted(document, np.arange(b - a + 1))
                    for text, item in index.value.candidates(shingles, document):
                        item_id, wanted = index.value.items[item]
                        shared = int(np.isin(wanted, shingles[edges[text] : edges[text + 1]]).sum())
                        if shared >= threshold * len(wanted):
                            rows.append((ids[a + text], item_id, shared, len(wanted), shared / len(wanted)))
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(
                        ("doc_id", "item_id", "shared", "item_shingles", "containment"), map(pa.array, zip(*rows))
                    )), schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()), ("item_shingles", pa.int64()), ("containment", pa.float64())]))

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCHES))
    return found
