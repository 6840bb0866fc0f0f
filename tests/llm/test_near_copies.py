import itertools
import random

import numpy as np
from xxhash import xxh64_intdigest

from lumbung.llm.components import connected_components
from lumbung.llm.decontamination import find_items
from lumbung.llm.simhash import close_fingerprints, near_duplicates


def components(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def simple_print(text, size=3):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts, no_docs):
    prints = {i: simple_print(text) for i, text in enumerate(odd_texts)}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    low = components(prints, links)
    rows = near_duplicates(odd_docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", low[i]) for i in prints}
    assert near_duplicates(no_docs).count() == 0


def test_trie_join_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr("lumbung.llm.simhash.PRINTS_IN_TASK", 32)  # several subtries
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(200)}
    for value in list(values)[:120]:  # chains of values, one to four bits apart
        for _ in range(3):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in close_fingerprints(prints, 3).collect()]
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 64 for a, b in links)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & mask).bit_count() <= 3]
    assert components(values, links) == components(values, near)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    wanted = components({n for e in edges for n in e}, edges)
    assert found == {n: low for n, low in wanted.items() if n != 7 or low != 7}


def test_items_are_found_by_exact_containment(spark, odd_docs, odd_texts, no_docs):
    long = odd_texts[-1].split(" ")
    items = [
        (0, " ".join(long[9000:9030])), (1, " ".join(long[100:140] + odd_texts[10].split(" ")[:3])), (2, odd_texts[5]), (3, "one"), (4, None),
        (5, "no such words anywhere in here at all"), (6, " ".join(long[300:320] + ["gap"] + long[320:340])),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    wanted = {}
    for (item, a), (doc, b) in itertools.product(items, enumerate(odd_texts)):
        if shingles(a) and len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a)):
            wanted[doc, item] = len(shingles(a) & shingles(b))
    found = {(r["doc_id"], r["item_id"]): r["shared"] for r in find_items(odd_docs, table).collect()}
    assert found == wanted and (15, 0) in found and (15, 1) in found
    assert find_items(no_docs, table).count() == 0 == find_items(odd_docs, table.limit(0)).count()
