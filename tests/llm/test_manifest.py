"""The Merkle tree against a plain recursive one; all texts are made up for the tests."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lumbung.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes):
    """The root of `nodes`, and the siblings of each of them up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, position in enumerate(at):
            first = position // 8 * 8
            paths[i].append((nodes[first:position], nodes[position + 1:first + 8]))
            at[i] = position // 8
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    trees = defaultdict(list)
    for doc_id, lang, text in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, leaf((doc_id, lang, text)), text))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = {lang: climb([row[2] for row in sorted(trees[lang], key=lambda r: r[:3])]) for lang in langs}
    root, upper = climb([climbed[lang][0] for lang in langs])
    found = Counter()
    for lang, above in zip(langs, upper):
        subroot, paths = climbed[lang]
        for (known, doc_id, own, text), path in zip(sorted(trees[lang], key=lambda r: r[:3]), paths):
            proof = digest(part for left, right in path + above for part in left + right)
            folded = leaf((doc_id if known else None, lang, text and text.lower()))
            for left, right in path + above:
                folded = digest([*left, folded, *right])
            found[(doc_id if known else None, own, subroot, root, proof, folded, folded == root)] += 1
    return found


def audited(spark, rows, height=4):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    docs = docs.withColumn("digest", F.lit(1)).withColumn("position", F.lit("x"))
    received = ["doc_id", "lang", F.lower("text")]
    result = manifest.audit(docs, FIELDS, [F.col(c) if isinstance(c, str) else c for c in received], height=height)
    return Counter(tuple(row) for row in result.collect())


@pytest.mark.parametrize("height", [1, 4])
def test_equals_a_plain_tree(spark, height):
    rows = [(i, "en", f"Text {i}" if i % 2 else f"text {i}") for i in range(523)]
    rows += [(i, "de", None) for i in range(8)] + [(i, None, "") for i in range(65)] + [(9, "été", "Alone")]
    rows += [(-i, f"l{i}", "x") for i in range(9)]
    assert audited(spark, rows, height) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, "en", "A"), (None, "en", "A"), (None, None, None), (3, "en", "B"), (3, "en", "b"), (3, "en", "b")]
    assert audited(spark, rows) == expected(rows)
    assert audited(spark, [(1, None, "A")]) == expected([(1, None, "A")])
    assert audited(spark, []) == Counter()
