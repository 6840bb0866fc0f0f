"""Near-duplicate documents by SimHash: a self-join over the binary trie of fingerprints.

Two nodes of the trie are visited together only while the bits in which their prefixes
differ stay within the budget. One half of the bits of a close pair holds at most half
of the differing bits, rounded down, so the trie is walked twice, with either half on
top and that smaller budget for it, which prunes most pairs of nodes early.

Subtries are dealt to tasks by their first bits. A task returns links that connect what
it found, not every pair, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lumbung.llm.components import connected_components
from lumbung.llm.storage import stored
from lumbung.llm.text_arrays import column_bytes

SEED = 42
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19
PRINTS_IN_TASK = 1 << 13


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the runs of `words` words, repeats included; 0 without any word.

    Words are separated by ASCII white space, with A-Z in lower case. A shorter text is
    one run. A bit is set when more than half of the 64-bit hashes have it.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate(len(part) + 1 for part in parts))
    starts = [0, *ends]
    ends = ends[words - 1 :] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        hashes = [xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts[at:], ends[at : at + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big")


def fingerprint_column(words: int):
    """Column function from text to fingerprint, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(text or b"", words) for text in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return lambda text: prints(text.cast("binary"))


class Trie:
    """Binary trie over sorted distinct 64-bit values; `child[level]` has two columns, -1 where none."""

    def __init__(self, values: np.ndarray, top: int):
        self.child: list[np.ndarray] = []
        node = np.unique(values >> np.uint64(64 - top), return_inverse=True)[1] if top else np.zeros(len(values), np.int64)
        self.start = node
        for level in range(top, 64):
            bit = ((values >> np.uint64(63 - level)) & np.uint64(1)).astype(np.int64)
            below = np.cumsum(np.diff(node * 2 + bit, prepend=-1) != 0) - 1
            child = np.full((node[-1] + 1, 2), -1)
            child[node, bit] = below
            self.child.append(child)
            node = below

    def close_pairs(self, top: int, a: np.ndarray, b: np.ndarray, spent: int, half: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of values below the node pairs (a, b) that differ in at most `budget` bits."""
        waiting = [(top, a, b, np.full(len(a), spent))]
        while waiting:
            level, a, b, spent_ = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                middle = len(a) // 2
                waiting += [(level, a[:middle], b[:middle], spent_[:middle]), (level, a[middle:], b[middle:], spent_[middle:])]
                continue
            if level == 64:
                yield a[a != b], b[a != b]
                continue
            limit, child, steps = half if level < 32 else budget, self.child[level - top], []
            for x in (0, 1):
                for y in (0, 1):
                    left, right, total = child[a, x], child[b, y], spent_ + (x != y)
                    ok = (left >= 0) & (right >= 0) & (total <= limit)
                    if x > y:
                        ok &= a != b
                    steps.append((left[ok], right[ok], total[ok]))
            a, b, spent_ = (np.concatenate(x) for x in zip(*steps))
            if len(a):
                waiting.append((level + 1, a, b, spent_))


def join_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of linked values; a label is the smallest number of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _turned(value: Column, turn: Column) -> Column:
    """The value with its halves swapped where `turn` is 1."""
    return F.when(turn == 1, F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))).otherwise(value)


def close_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Links `a, b` that connect all values of `fingerprint` (distinct) within `bits` differing bits."""
    half = bits // 2
    count = prints.count()
    top = min(max(int(count // PRINTS_IN_TASK).bit_length(), 0), 24) if half <= 1 else 0
    flips = range(top) if half else ()
    # Subtries that may hold a pair: the same one, or two whose prefixes differ in one bit.
    prefix = F.shiftrightunsigned("turned", 64 - top) if top else F.lit(0).cast("long")
    homes = [F.struct(F.lit(-1).alias("flip"), prefix.alias("prefix"))] + [
        F.struct(F.lit(i).alias("flip"), prefix.bitwiseAND(F.lit(~(1 << i))).alias("prefix")) for i in flips
    ]
    dealt = (
        prints.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("turn"))
        .select("turn", _turned(F.col("fingerprint"), F.col("turn")).alias("turned"))
        .select("turn", "turned", F.explode(F.array(*homes)).alias("home"))
        .select("turn", "turned", "home.flip", "home.prefix")
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        turn, flip = int(group["turn"].iloc[0]), int(group["flip"].iloc[0])
        values = np.unique(group["turned"].to_numpy().view(np.uint64))
        trie = Trie(values, top)
        nodes = np.unique(trie.start)
        labels = np.arange(len(values))
        if flip < 0 or len(nodes) == 2:
            a, b = (nodes, nodes) if flip < 0 else (nodes[:1], nodes[1:])
            for x, y in trie.close_pairs(top, a, b, int(flip >= 0), half, bits):
                labels = join_links(labels, x, y)
        if turn:
            values = (values << np.uint64(32)) | (values >> np.uint64(32))
        moved = labels != np.arange(len(values))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[labels[moved]].view(np.int64)})

    return dealt.groupBy("turn", "flip", "prefix").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """`doc_id, fingerprint, component_id` for each row of `docs` (`doc_id, text`).

    Fingerprints (16 lower-case hex digits) link at `bits` or fewer differing bits; a
    component is named by the smallest `doc_id` that links reach. Null and empty texts
    have fingerprint 0 and link like any other. Rows without an id get the id of their
    component, null if no row of it has one.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), fingerprint_column(words)(F.col("text")).alias("fingerprint")), "prints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(close_fingerprints(prints, bits))
    named = prints.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
