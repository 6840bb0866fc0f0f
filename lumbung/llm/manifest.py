"""A Merkle tree over a dataset: one root vouches for every row, and a few digests prove each.

Every node is the SHA-256 digest of its children's digests, eight at most. A parent keeps
copies of its hash state before each child. To see what root a replaced row leads to,
the state before that row resumes with the new digest and the siblings to the right; the
siblings to the left are never hashed again.

Rows are hashed in blocks of a few thousand neighbours, so that one task builds several
levels at once, and a table of any size needs few passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumbung.llm.storage import stored

FAN_OUT = 8
PATH = "array<struct<left:string,right:string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: `-` for each NULL field, else its length in bytes, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """Neighbouring digests and the levels above them, with each parent's hash states."""

    def __init__(self, digests: list[bytes], levels: int):
        self.levels, self.states = [digests], []
        for _ in range(levels):
            children, parents, states = self.levels[-1], [], []
            for start in range(0, len(children), FAN_OUT):
                state = sha256()
                for child in children[start:start + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    def steps(self, position: int) -> list[tuple]:
        """For each level up: the hash state before the node, and the digests left and right of it."""
        found = []
        for digests, states in zip(self.levels, self.states):
            first = position - position % FAN_OUT
            left, right = digests[first:position], digests[position + 1:first + FAN_OUT]
            found.append((states[position], b"".join(left), b"".join(right)))
            position //= FAN_OUT
        return found


def fold(digest: bytes, steps: list[tuple]) -> bytes:
    """The root that `digest` leads to, resuming the state kept in front of it at each level."""
    for before, _, right in steps:
        state = before.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def _resumed(path: list[dict]) -> list[tuple]:
    """Steps above a block, from the siblings stored for it."""
    return [(sha256(step["left"].encode()), step["left"].encode(), step["right"].encode()) for step in path]


class Blocks:
    """Work on blocks of neighbouring nodes, each of which one task takes up to `height` levels up."""

    def __init__(self, height: int):
        self.height, self.size = height, FAN_OUT**height

    def group(self, nodes: DataFrame):
        return nodes.groupBy("tree", F.floor(F.col("position") / self.size))

    def _subtree(self, table: pa.Table) -> tuple[pa.Table, Subtree]:
        """The nodes of a block in order, and the levels above them: all that the tree has left, if few."""
        table, levels = table.sort_by("position"), 0
        while levels < self.height and FAN_OUT**levels < table["nodes"][0].as_py():
            levels += 1
        return table, Subtree([digest.encode() for digest in table["digest"].to_pylist()], levels)

    def roots(self, table: pa.Table) -> pa.Table:
        table, subtree = self._subtree(table)
        return pa.table({
            "tree": table["tree"][:1], "position": pa.array([table["position"][0].as_py() // self.size], pa.int64()),
            "digest": [subtree.levels[-1][0].decode()],
            "nodes": pa.array([-(-table["nodes"][0].as_py() // self.size)], pa.int64()),
        })

    def paths(self, nodes: pa.Table, above: pa.Table) -> pa.Table:
        """The siblings of each node of a block, up to the root of its tree."""
        nodes, subtree = self._subtree(nodes)
        upper = above["path"][0].as_py() if above.num_rows else []
        paths = [
            [{"left": left.decode(), "right": right.decode()} for _, left, right in subtree.steps(i)] + upper
            for i in range(nodes.num_rows)
        ]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": nodes["tree"], "position": nodes["position"], "path": pa.array(paths, kind)})

    def proofs(self, rows: pa.Table, above: pa.Table) -> pa.Table:
        """Proof and folded root of each row of a block."""
        rows, subtree = self._subtree(rows)
        upper = _resumed(above["path"][0].as_py())
        proofs, roots = [], []
        for i, received in enumerate(rows["received"].to_pylist()):
            steps = subtree.steps(i) + upper
            proofs.append(sha256(b"".join(part for _, left, right in steps for part in (left, right))).hexdigest())
            roots.append(fold(received.encode(), steps).decode())
        return pa.table({"key": rows["key"], "tree": rows["tree"], "leaf": rows["digest"],
                         "proof_sha256": proofs, "folded_root": roots})


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's `position` in its tree, by `order`, and the tree's number of `nodes`.

    Rows are sorted over many tasks; only the number of rows that each task holds of a tree
    is summed up to find where it starts.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = stored(ranged.withColumn("rank", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("rank", 33)
    runs = ranked.groupBy("tree", part.alias("part")).agg(F.min("rank").alias("first"), F.count("*").alias("rows"))
    starts = runs.selectExpr(
        "tree AS of", "part", "first - coalesce(sum(rows) OVER (PARTITION BY tree ORDER BY part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base", "sum(rows) OVER (PARTITION BY tree) AS nodes"
    )
    joined = ranked.join(starts, (F.col("tree") == F.col("of")) & (part == F.col("part")))
    return joined.withColumn("position", F.col("rank") - F.col("base")).drop("rank", "of", "part", "base")


def _tiers(leaves: DataFrame, blocks: Blocks) -> list[DataFrame]:
    """Roots of blocks of `leaves`, then of blocks of these, until one node of each tree is left."""
    schema = "tree string, position long, digest string, nodes long"
    tiers = [leaves.select("tree", "position", "digest", "nodes")]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        tiers.append(stored(blocks.group(tiers[-1]).applyInArrow(lambda nodes: blocks.roots(nodes), schema), "digests"))
    return tiers


def _paths(tiers: list[DataFrame], above: DataFrame, blocks: Blocks) -> DataFrame:
    """Siblings up to the root, for each node of the lowest of `tiers`; `above` holds them for the highest."""
    for tier in reversed(tiers):
        joined = blocks.group(tier).cogroup(above.groupBy("tree", "position"))
        schema = f"tree string, position long, path {PATH}"
        above = stored(joined.applyInArrow(lambda nodes, above: blocks.paths(nodes, above), schema), "paths")
    return above


def audit(
    docs: DataFrame, fields: Sequence[str], received: Sequence[Column], tree: str = "lang", order: str = "doc_id",
    height: int = 4,
) -> DataFrame:
    """Builds the tree over `docs` and checks each row against it as it was `received`, alone.

    The rows of each value of `tree` form a tree of their own, sorted by `order`; the roots
    of these trees, sorted by that value in bytes, NULL first, are the leaves of the whole. The
    digest of a row covers `fields`; `received` gives the same fields as they arrived.

    Returns for each row its `order` column, `leaf` (its digest), `subroot`, `root`,
    `proof_sha256` (digest of all siblings up to the root), `folded_root` (the root that the
    received row leads to) and `verified`. Rows that share an `order` value, or have none (they
    come first), are sorted by their digests; repeated rows are leaves of their own. A task
    hashes up to `height` levels at once, which changes no result.
    """
    blocks = Blocks(height)
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("key"),
        row_digest([F.col(name) for name in fields]).alias("digest"), row_digest(received).alias("received"),
    )
    leaves = _numbered(stored(rows, "leaves"), ["key", "digest"])
    tiers = _tiers(leaves, blocks)
    subroots = _numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"])
    upper = _tiers(subroots, blocks)
    top = upper[-1].first()
    nothing = docs.sparkSession.createDataFrame([], f"tree string, position long, path {PATH}")
    above = _paths(upper[:-1], nothing, blocks).join(subroots.select("position", "key", "digest"), "position").select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "digest"
    )
    schema = StructType([leaves.schema["key"], leaves.schema["tree"]])
    for name in ("leaf", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    paths = _paths(tiers[1:-1], above, blocks)
    proofs = blocks.group(leaves).cogroup(paths.groupBy("tree", "position")).applyInArrow(
        lambda rows, above: blocks.proofs(rows, above), schema
    )
    root = F.lit(top.digest if top else None).cast("string")
    return proofs.join(above.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.col("key").alias(order), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
