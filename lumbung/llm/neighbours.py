"""Near-duplicate vectors by NN-descent: neighbours of neighbours are likely neighbours.

Every vector keeps a list of its nearest ones. Lists begin with vectors that fall on the
same side of random planes. In each round the members of a neighbourhood meet, and each
keeps the best it has seen. For an audit, some vectors get a probe: a built vector that barely
links with them. Rounds go on until few lists change and the wanted share of probes has found
a link. If that fails, all vectors of a label are compared, in blocks.

A list that holds nothing but links is saturated: there may be more. Vectors with such
lists start new ones, for vectors outside their component, until none adds a link. Then
every list grows to the whole component, whose members are compared exactly, in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.llm.simhash import join_links
from lumbung.llm.storage import stored

EDGES = "node long, other long, cosine double"
PLANES, MOST_PLANES, TABLES = 5, 24, 10
MEETING = 64
GROUP = 512
COMPARED = 1024
AUDITED = 512


def _units(column: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.stack(column.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(ids: np.ndarray, parts: np.ndarray, units: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector of a group with its `size` nearest ones of other components there, and their cosines."""
    cosine = units @ units.T
    cosine[parts[:, None] == parts] = -2
    size = min(size, len(ids) - 1)
    near = np.argpartition(-cosine, size - 1, axis=1)[:, :size] if size else np.zeros((len(ids), 0), np.int64)
    return np.repeat(ids, size), ids[near].reshape(-1), np.take_along_axis(cosine, near, axis=1).reshape(-1)


def _groups(rows: DataFrame, key: list[str], size: int) -> DataFrame:
    """Lets the vectors of each `key` meet and gives each its nearest ones.

    Tasks take many groups at once, since most are small.
    """

    def meet(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("group")
        edges = np.flatnonzero(np.diff(table["group"].to_numpy())) + 1
        columns = table["id"].to_numpy(), table["component"].to_numpy(), _units(table["embedding"])
        found = [_nearest(*group, size) for group in zip(*(np.split(column, edges) for column in columns))]
        edges = pd.DataFrame(dict(zip(("node", "other", "cosine"), map(np.concatenate, zip(*found)))))
        return edges[edges["cosine"] > -1.5]

    tasks = max(8, rows.count() // 20000)
    grouped = rows.select(F.xxhash64(*key).alias("group"), "id", "component", "embedding").withColumn("task", F.pmod("group", F.lit(tasks)))
    return grouped.groupBy("task").applyInPandas(meet, EDGES)


def _shorten(edges: DataFrame, size: int) -> DataFrame:
    """The `size` nearest distinct ones of each node."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    distinct = edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    return distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")


def _first_lists(vectors: DataFrame, size: int) -> DataFrame:
    """Lists from groups on the same side of random planes; crowded groups are split at random.

    Each doubling of a label adds a plane, so that its groups keep their size.
    """
    width = len(vectors.select("embedding").first()[0])
    needed = F.ceil(F.log2(F.count("*") / GROUP)).cast("int")
    labels = stored(vectors.groupBy("label").agg(F.least(F.greatest(needed, F.lit(PLANES)), F.lit(MOST_PLANES)).alias("planes")), "planes")
    most = labels.agg(F.max("planes")).first()[0]
    planes = np.random.default_rng(11).normal(size=(TABLES * most, width))

    @F.pandas_udf("array<long>")
    def sides(rows: pd.Series) -> pd.Series:
        above = (np.stack(rows.to_list()) @ planes.T > 0).reshape(len(rows), TABLES, most)
        return pd.Series(list(above @ (1 << np.arange(most))))

    placed = vectors.select("id", "component", "label", "embedding", F.posexplode(sides("embedding")).alias("table", "side"))
    placed = placed.join(labels, "label").withColumn("side", F.expr("side & (shiftleft(1L, planes) - 1)")).drop("planes")
    crowd = placed.groupBy("label", "table", "side").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    placed = placed.join(crowd, ["label", "table", "side"]).withColumn("part", F.pmod(F.xxhash64("id", "table"), F.col("parts")))
    return _shorten(_groups(placed, ["label", "table", "side", "part"], size), size)


def _meet_neighbours(lists: DataFrame, vectors: DataFrame, size: int, number: int) -> DataFrame:
    """One round: the vectors around each node meet; those around a hub meet in parts."""
    around = lists.select("node", "other").union(lists.select("other", "node")).distinct()
    hubs = around.groupBy("node").agg(F.ceil(F.count("*") / MEETING).alias("parts"))
    met = around.join(hubs, "node").withColumn("part", F.pmod(F.xxhash64("other", F.lit(number)), F.col("parts")))
    met = met.select("node", "part", F.col("other").alias("id")).join(vectors.select("id", "component", "embedding"), "id")
    return stored(_shorten(lists.union(_groups(met, ["node", "part"], size)), size), "lists")


def _probes(vectors: DataFrame, threshold: float) -> DataFrame:
    """`id, component, label, embedding` of built vectors, each just within `threshold` of one of `vectors`."""
    near = threshold + (1 - threshold) / 100

    def build(batches):
        for rows in batches:
            if len(rows):
                units = _units(rows["embedding"])
                aside = np.stack([np.random.default_rng(abs(i)).normal(size=units.shape[1]) for i in rows["id"].tolist()])
                aside -= (aside * units).sum(axis=1, keepdims=True) * units
                aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
                yield rows.assign(embedding=list(near * units + (1 - near**2) ** 0.5 * aside))

    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "component", "label", "embedding")
    built = chosen.mapInPandas(build, chosen.schema).withColumn("id", F.xxhash64("id", F.lit("probe")))
    return built.withColumn("component", F.col("id"))


def _paired_blocks(members: DataFrame) -> DataFrame:
    """Deals the members of each component into blocks of equal size; every two blocks meet once, as `low, high`."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / COMPARED).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "copies", "embedding"
    )


def _compared_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links `node, other` that connect all linked vectors, from comparing every two of a label."""

    def link(table: pd.DataFrame) -> pd.DataFrame:
        ids, units = table["id"].to_numpy(), _units(table["embedding"])
        left = (table["block"] == table["low"]).to_numpy()
        a, b = np.flatnonzero(left), np.flatnonzero(~left | (table["low"] == table["high"]).to_numpy())
        x, y = np.nonzero(units[a] @ units[b].T >= threshold)
        first = join_links(np.arange(len(ids)), a[x], b[y])
        moved = first != np.arange(len(ids))
        return pd.DataFrame({"node": ids[moved], "other": ids[first[moved]]})

    dealt = _paired_blocks(vectors.withColumn("component", F.xxhash64("label")))
    return dealt.groupBy("component", "low", "high").applyInPandas(link, "node long, other long")


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """`id, links`: how many vectors each member's own component links it with, counting copies."""

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        left = table["block"] == table["low"]
        a, b = table[left], table[~left] if table["low"].iloc[0] != table["high"].iloc[0] else table
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "links": []}).astype("int64")
        linked = (_units(a["embedding"]) @ _units(b["embedding"]).T >= threshold) & (a["id"].to_numpy()[:, None] != b["id"].to_numpy())
        out = [pd.DataFrame({"id": a["id"], "links": linked @ b["copies"].to_numpy()})]
        if b is not table:
            out.append(pd.DataFrame({"id": b["id"], "links": a["copies"].to_numpy() @ linked}))
        return pd.concat(out)

    return _paired_blocks(members).groupBy("component", "low", "high").applyInPandas(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _known_classes(classes: DataFrame, threshold: float, size: int, recall: float, rounds: int) -> DataFrame:
    """`content, links, component_id` of distinct vectors of one length (`content, vec_id, copies, label, embedding`)."""
    vectors = stored(classes.withColumn("id", F.xxhash64("content")).withColumn("component", F.col("id")), "distinct-vectors")
    probes = stored(_probes(vectors, threshold), "probes")
    built = [row["id"] for row in probes.select("id").collect()]
    searched = stored(vectors.select(probes.columns).union(probes), "searched-vectors")
    lists = stored(_first_lists(searched, size), "lists")
    for number in range(rounds):
        better = _meet_neighbours(lists, searched, size, number)
        changed = better.join(lists, ["node", "other"], "left_anti").count()
        lists = better
        linked = lists.where(F.col("node").isin(built) & (F.col("cosine") >= threshold)).select("node").distinct()
        if changed <= 0.02 * lists.count() and linked.count() >= recall * len(built):
            links = lists.where(F.col("cosine") >= threshold)
            full = links.groupBy("node").agg(F.count("*").alias("held")).where(F.col("held") >= size).select(F.col("node").alias("id"))
            links = links.where(~F.col("node").isin(built) & ~F.col("other").isin(built))
            break
    else:
        links = stored(_compared_links(vectors, threshold), "links")
        full = vectors.select("id").limit(0)
    vectors = vectors.drop("component")
    while True:
        found = stored(connected_components(links.select("node", "other")), "components")
        saturated = vectors.join(full, "id", "left_semi").join(found, F.col("id") == F.col("node"))
        more = stored(_first_lists(saturated, size).where(F.col("cosine") >= threshold), "links") if not saturated.isEmpty() else None
        if more is None or more.isEmpty():
            break
        links = links.union(more)
    members = vectors.join(found, F.col("id") == F.col("node")).select("id", "component", "copies", "embedding")
    counts = _links_within(members, threshold)
    named = vectors.join(found, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(smallest, "component").join(counts, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id"
    )


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.98, size: int = 10, recall: float = 0.99, rounds: int = 6) -> DataFrame:
    """`vec_id, n_links, component_id, kept` for each row of `rows` (`vec_id, embedding, label`).

    Vectors link at a cosine of `threshold` or more when their labels are equal and not
    null. Those that are null, empty, zero, or hold null or non-finite components link with
    nothing. Each length of vectors is searched for itself, since different ones never link.
    `n_links` counts directly linked rows, `component_id` is the smallest id that links
    reach, and `kept` marks the row that has it. Equal vectors are compared once; repeated rows count as vectors of their own.
    If `rounds` rounds don't reach `recall`, every two vectors of a label are compared.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", F.col("label").alias("label"))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound & F.col("label").isNotNull(), F.lit(False)))
    content = F.sha2(F.concat_ws(",", "label", F.col("embedding").cast("array<string>")), 256)
    rows = stored(rows.withColumn("content", F.when(F.col("sound"), content)), "vectors")
    classes = rows.where("sound").groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    length = F.size("embedding")
    lengths = [row[0] for row in rows.where("sound").select(length).distinct().collect()]
    known = rows.select("content", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component_id")).limit(0)
    for width in sorted(lengths):
        same = classes if len(lengths) == 1 else classes.where(length == width)
        known = known.union(_known_classes(same, threshold, size, recall, rounds))
    return rows.join(known, "content", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
