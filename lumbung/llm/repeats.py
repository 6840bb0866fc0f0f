"""Removes passages that an earlier document already holds, by distributed prefix doubling.

Byte strings are ranked at growing lengths, and what is unique at one length is never
ranked at the next. Ranks are 64-bit names of content, so equal strings get equal ranks in
every task and Spark only has to bring equal ranks together.

1. Length 16: only at anchors, the positions with the smallest rank in every window of the
   full length. Two equal windows have the same anchor, so a window can repeat only if the
   rank of its anchor does. Anchors with a unique rank drop out here.
2. Longer: each remaining anchor sends the text around it to the task that owns its rank.
   There, ranks double: a pair of ranks at offset 16 names 32 bytes, and so on until the
   full length; positions drop out as soon as they are unique.

Texts travel in compressed blocks of about a megabyte. A block sends each distinct
surrounding once, so a passage shared by very many documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.storage import stored
from lumbung.llm.text_arrays import SpanHashes, blocks, column_bytes, mix

FIRST_LENGTH = 16
# A task compares the texts of its ranks in this many slices, to bound its memory.
SLICES = 32
LAST = np.iinfo(np.int64).max
REMOVALS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 3)


def _unpacked(value: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value), kind)


class AnchoredText:
    """Windows of `length` bytes within the texts of a block, grouped by their anchors.

    Group i covers the windows that start at `start[i]` and the `count[i]` - 1 positions
    after it; `rank[i]` names the bytes at their common anchor, `document[i]` is the text's
    number.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, length: int):
        self.data, self.length = data, length
        ends = np.cumsum(sizes)
        self.rank, self.content = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.start = self.count = self.document = np.zeros(0, np.int64)
        if len(data) < length:
            return
        name = SpanHashes(data)
        ranks = name.runs(FIRST_LENGTH)
        place_bits = np.uint64(int(len(data)).bit_length())
        # The smallest rank of each window, the first of equal ones; low bits hold its place.
        least = (ranks >> place_bits << place_bits) | np.arange(len(ranks), dtype=np.uint64)
        width, span = length - FIRST_LENGTH + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        document = np.repeat(np.arange(len(sizes)), sizes)[: len(anchor)]
        inside = np.flatnonzero(np.arange(len(anchor)) + length <= ends[document])
        if not len(inside):
            return
        anchor, document = anchor[inside], document[inside]
        first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
        self.start, self.count = inside[first], np.diff(first, append=len(inside))
        self.rank, self.document = ranks[anchor[first]], document[first]
        # Distinct surroundings differ in their bytes, their size or the place of the anchor.
        shape = (self.count * length + anchor[first] - self.start).astype(np.uint64)
        self.content = mix(name(self.start, self.start + self.count - 1 + length) + shape)

    def surroundings(self, chosen: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct surroundings among the chosen groups.

        Returns a group that shows each, the smallest document id that holds it, and for
        every chosen group the number of its surrounding.
        """
        order = np.argsort(self.content[chosen], kind="stable")
        content = self.content[chosen][order]
        new = np.diff(content, prepend=~content[:1]) != 0
        number = np.empty(len(chosen), np.int64)
        number[order] = np.cumsum(new) - 1
        smallest = np.minimum.reduceat(ids[self.document[chosen]][order], np.flatnonzero(new)) if len(chosen) else np.zeros(0, np.int64)
        return chosen[order][new], smallest, number


def upper_half(rank: np.ndarray) -> np.ndarray:
    """Half of each rank: enough to tell apart the ranks of one owner.

    Two that agree by chance only cost a comparison of their texts.
    """
    return (rank >> np.uint64(32)).astype(np.uint32)


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of runs that begin at `start` and hold `count`."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def repeated_windows(data: np.ndarray, count: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each surrounding a bit mask of the windows that a smaller owner holds as well.

    `data` joins the surroundings; surrounding i has `count[i]` windows and `owner[i]` is
    the smallest document with it. Ranks double until they name `length` bytes.
    """
    sizes = count + length - 1
    begin = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(count)), count)
    place = _spread(begin, count)
    rank, known = SpanHashes(data).runs(FIRST_LENGTH), FIRST_LENGTH
    while True:
        order = np.argsort(rank[place], kind="stable")
        ranks = rank[place][order]
        first = np.flatnonzero(np.diff(ranks, prepend=~ranks[:1]) != 0)
        size = np.diff(first, append=len(ranks))
        if known == length:
            smallest = np.minimum.reduceat(owner[of[order]], first) if len(first) else np.zeros(0, np.int64)
            hit = order[np.repeat(smallest, size) < owner[of[order]]]
            mask = np.zeros(len(count), np.uint64)
            np.bitwise_or.at(mask, of[hit], np.uint64(1) << (place[hit] - begin[of[hit]]).astype(np.uint64))
            return mask
        keep = np.sort(order[np.repeat(size, size) > 1])
        of, place = of[keep], place[keep]
        step = min(known, length - known)
        rank = mix(rank[:-step] * np.uint64(3) + rank[step:])
        known += step


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Removes each byte covered by a `length`-byte string that also starts in a document with a smaller id.

    Takes `doc_id, text`; other columns are ignored. Overlapping strings count, matches
    never cross documents, and strings are judged on the input. Null texts are empty.
    Rows with equal ids do not remove each other's text; rows without an id come last.
    `length` lies between 17 and 79. Returns `doc_id, n_bytes, n_removed, n_spans, kept` (the rest, as bytes).
    """
    if not FIRST_LENGTH < length < FIRST_LENGTH + 64:
        raise ValueError("length must lie between 17 and 79")

    def compress(batches):
        for batch in batches:
            texts, ids = column_bytes(batch.column("text")), batch.column("doc_id").to_pylist()
            for a, b in blocks(texts):
                sizes = np.fromiter(map(len, texts[a:b]), np.int64, b - a)
                yield pa.RecordBatch.from_pydict({"ids": [ids[a:b]], "sizes": [sizes.tolist()], "data": [_packed(b"".join(texts[a:b]))]})

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compress, "ids array<long>, sizes array<long>, data binary")
    texts = stored(texts.withColumn("block", F.monotonically_increasing_id()), "blocks")
    owners = max(8, texts.count() // 16)

    def opened(batch: pa.RecordBatch) -> Iterator[tuple[int, AnchoredText, np.ndarray, list, np.ndarray, dict]]:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8) if sizes.sum() else np.zeros(0, np.uint8)
            ids = np.array([LAST if i is None else i for i in row["ids"]], np.int64)
            yield row["block"], AnchoredText(data, sizes, length), ids, row["ids"], sizes, row

    def slice_of(rank: np.ndarray) -> np.ndarray:
        return (rank // np.uint64(owners) % np.uint64(SLICES)).astype(np.int64)

    def deal(rank: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Numbers of the ranks that each owner gets, slice by slice."""
        owner = (rank % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner * SLICES + slice_of(rank), kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if len(part):
                yield int(owner[part[0]]), part

    def anchor_ranks(batches):
        for batch in batches:
            for block, text, ids, *_ in opened(batch):
                # Each rank once for a document, twice at most for a block.
                order = np.lexsort((ids[text.document], text.rank))
                pairs, owners_ = text.rank[order], ids[text.document][order]
                new = np.ones(len(pairs), bool)
                new[1:] = (pairs[1:] != pairs[:-1]) | (owners_[1:] != owners_[:-1])
                pairs = pairs[new]
                again = np.zeros(len(pairs), bool)
                again[2:] = pairs[2:] == pairs[:-2]
                pairs = pairs[~again]
                for owner, part in deal(pairs):
                    yield pa.RecordBatch.from_pydict({"owner": [owner], "block": [block], "ranks": [upper_half(pairs[part]).tobytes()]})

    def shared_ranks(key, table):
        lists = [np.frombuffer(x, np.uint32) for x in table.column("ranks").to_pylist()]
        ranks = np.concatenate(lists)
        order = np.argsort(ranks, kind="stable")
        equal = np.flatnonzero(np.diff(ranks[order]) == 0)
        shared = np.zeros(len(ranks), bool)
        shared[order[equal]] = shared[order[equal + 1]] = True
        ends = np.cumsum([len(x) for x in lists])
        found = [ranks[a:b][shared[a:b]].tobytes() for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
        return pa.table({"owner": table.column("owner"), "block": table.column("block"), "ranks": pa.array(found, pa.binary())})

    ranks = texts.mapInArrow(anchor_ranks, "owner long, block long, ranks binary")
    shared = ranks.groupBy("owner").applyInArrow(shared_ranks, "owner long, block long, ranks binary")
    shared = shared.where(F.length("ranks") > 0).groupBy("block").agg(F.collect_list(F.struct("owner", "ranks")).alias("found"))
    # Blocks with the ranks that other documents share. Both uses below read one shuffle of the texts.
    texts = texts.join(stored(shared, "shared-ranks"), "block", "left")

    def chosen_groups(text: AnchoredText, row: dict) -> np.ndarray:
        def named(owner, half):
            return (owner << np.uint64(32)) | half

        found = [named(np.uint64(x["owner"]), np.frombuffer(x["ranks"], np.uint32)) for x in row["found"] or []]
        mine = named(text.rank % np.uint64(owners), upper_half(text.rank))
        return np.flatnonzero(np.isin(mine, np.concatenate(found))) if found else np.zeros(0, np.int64)

    def send(batches):
        for batch in batches:
            for block, text, ids, _, _, row in opened(batch):
                shown, smallest, _ = text.surroundings(chosen_groups(text, row), ids)
                for owner, part in deal(text.rank[shown]):
                    group = shown[part]
                    data = text.data[_spread(text.start[group], text.count[group] + length - 1)]
                    yield pa.RecordBatch.from_pydict({
                        "owner": [owner], "block": [block], "slices": [np.bincount(slice_of(text.rank[group]), minlength=SLICES).tolist()],
                        "counts": [_packed(text.count[group])],
                        "smallest": [_packed(smallest[part])], "data": [_packed(data)],
                    })

    def compare(key, table):
        rows = table.to_pylist()
        counts = [_unpacked(row["counts"], "i8") for row in rows]
        smallest = [_unpacked(row["smallest"], "i8") for row in rows]
        data = [_unpacked(row["data"], "u1") for row in rows]
        # Where each slice of a row ends, in surroundings and in bytes.
        ends = [np.cumsum([0, *row["slices"]]) for row in rows]
        bytes_ = [np.concatenate([[0], np.cumsum(count + length - 1)])[end] for count, end in zip(counts, ends)]
        each = [np.zeros(len(count), np.uint64) for count in counts]
        for i in range(SLICES):
            spans = [slice(end[i], end[i + 1]) for end in ends]
            masks = repeated_windows(
                np.concatenate([x[end[i] : end[i + 1]] for x, end in zip(data, bytes_)]),
                np.concatenate([x[span] for x, span in zip(counts, spans)]),
                np.concatenate([x[span] for x, span in zip(smallest, spans)]), length,
            )
            begin = 0
            for mask, span in zip(each, spans):
                size = span.stop - span.start
                mask[span] = masks[begin : begin + size]
                begin += size
        return pa.table({
            "owner": table.column("owner"), "block": table.column("block"), "masks": pa.array([_packed(x) for x in each], pa.binary())
        })

    sent = texts.mapInArrow(send, "owner long, block long, slices array<long>, counts binary, smallest binary, data binary")
    masks = sent.groupBy("owner").applyInArrow(compare, "owner long, block long, masks binary")
    masks = masks.groupBy("block").agg(F.collect_list(F.struct("owner", "masks")).alias("answers"))

    def remove(batches):
        for batch in batches:
            for _, text, ids, given, sizes, row in opened(batch):
                chosen = chosen_groups(text, row)
                shown, smallest, number = text.surroundings(chosen, ids)
                mask = np.zeros(len(shown), np.uint64)
                answers = {answer["owner"]: answer["masks"] for answer in row["answers"] or []}
                for owner, part in deal(text.rank[shown]):
                    mask[part] = _unpacked(answers[owner], "u8")
                count = text.count[chosen]
                start, of = _spread(text.start[chosen], count), np.repeat(np.arange(len(chosen)), count)
                shift = (start - text.start[chosen][of]).astype(np.uint64)
                later = ids[text.document[chosen]] > smallest[number] if len(chosen) else np.zeros(0, bool)
                hit = start[later[of] | ((mask[number[of]] >> shift) & np.uint64(1)).astype(bool)]
                change = np.zeros(len(text.data) + 1, np.int64)
                np.add.at(change, hit, 1)
                np.add.at(change, hit + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                ends = np.cumsum(sizes)
                out = {name: [] for name in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
                for doc_id, a, b in zip(given, (ends - sizes).tolist(), ends.tolist()):
                    part = gone[a:b]
                    values = (doc_id, b - a, int(part.sum()), int((np.diff(part.astype(np.int8), prepend=0) == 1).sum()), text.data[a:b][~part].tobytes())
                    for column, value in zip(out.values(), values):
                        column.append(value)
                out["doc_id"] = pa.array(out["doc_id"], pa.int64())
                yield pa.RecordBatch.from_pydict(out)

    return texts.join(masks, "block", "left").mapInArrow(remove, REMOVALS)
