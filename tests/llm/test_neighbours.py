import numpy as np

from lumbung.llm.neighbours import near_duplicate_vectors


def expected(rows):
    """All pairs, in double precision."""
    good = [i for i, (_, e, label) in enumerate(rows) if label is not None and e and None not in e and np.isfinite(e).all() and any(e) and len(e) == 16]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in good}
    links = {i: [j for j in good if i in unit and j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98] for i in range(len(rows))}
    low = {i: rows[i][0] for i in links}
    for _ in rows:
        for i, near in links.items():
            for j in near:
                low[i] = low[j] = min(low[i], low[j])
    return {rows[i][0]: (len(near), low[i], low[i] == rows[i][0]) for i, near in links.items()}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("lumbung.llm.neighbours.COMPARED", 16)  # several blocks in a component
    draw = np.random.default_rng(2)
    rows = []
    for i in range(240):
        if i % 3 and rows:
            near = np.array(rows[draw.integers(len(rows)) // 8 * 8][1]) + draw.normal(size=16) * 0.03
        else:
            near = draw.normal(size=16)
        rows.append([i, near.tolist(), int(i % 5 == 0)])
    rows += [[300 + i, rows[0][1], rows[0][2]] for i in range(4)]
    rows += [[400, None, 1], [401, [0.0] * 16, 1], [402, [float("nan")] + [1.0] * 15, 1], [403, [None] + [1.0] * 15, 1], [404, rows[0][1], None], [405, [], 1], [406, [1.0], 1], [407, [float("inf")] * 16, 1]]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, node string").repartition(4)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}
    assert found == expected(rows)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.where("vec_id = 401")).collect()[0]["n_links"] == 0


def test_lone_pairs_are_found_when_the_search_falls_short(spark, monkeypatch):
    monkeypatch.setattr("lumbung.llm.neighbours.GROUP", 4)  # first groups miss many pairs
    monkeypatch.setattr("lumbung.llm.neighbours.COMPARED", 128)
    draw = np.random.default_rng(5)
    first = draw.normal(size=(300, 16))
    both = np.concatenate([first, first + draw.normal(size=first.shape) * 0.03])
    rows = [(i, row.tolist(), 1) for i, row in enumerate(both)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["component_id"] for r in near_duplicate_vectors(table, rounds=0).collect()}
    assert found == {i: i % 300 for i in range(600)}


def test_vectors_of_every_length_link(spark):
    draw = np.random.default_rng(6)
    rows = []
    for length, number in ((16, 40), (8, 20), (3, 2)):
        for row in draw.normal(size=(number, length)):
            rows += [(len(rows), row.tolist(), 1), (len(rows) + 1, (row * 2 + 0.001).tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (1, i // 2 * 2) for i in range(len(rows))}
