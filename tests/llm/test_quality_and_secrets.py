import hashlib

import numpy as np
from pyspark.sql import functions as F

from lumbung.llm import quality, secret_scan


def test_classifier_separates_held_out_texts(spark, sentence, odd_docs, odd_texts, no_docs):
    good = [(i, sentence(i, 40 + i % 50).capitalize() + ".", 1) for i in range(300)]
    poor = [(i, " | ".join(sentence(i, 40 + i % 50).split()), 0) for i in range(300, 420)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, quality int").withColumn("statistics", quality.statistics_column(F.col("text")))
    model = quality.train(rows.where("doc_id % 3 != 0"))
    held_out = quality.classify(rows.where("doc_id % 3 = 0"), model)
    right = held_out.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    odd = quality.classify(odd_docs.withColumn("statistics", quality.statistics_column(F.col("text"))), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.classify(no_docs.withColumn("statistics", quality.statistics_column(F.col("text"))), model).count() == 0


def test_margin_is_a_difference_of_log_densities():
    draw = np.random.default_rng(3)
    parts = [draw.normal(size=(40000, 3)) @ np.diag([1, 2, 3]), draw.normal(size=(60000, 3)) + 1]
    model = quality.fit(np.array([40000, 60000]), np.array([p.sum(0) for p in parts]), np.array([p.T @ p for p in parts]), 0, 0)
    x = draw.normal(size=(5, 3))

    def density(part):
        spread, mean = np.cov(part.T, bias=True), part.mean(0)
        return -0.5 * np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(spread), x - mean) - 0.5 * np.log(np.linalg.det(spread))

    assert np.allclose(model.margins(x), density(parts[1]) - density(parts[0]) + np.log(1.5), atol=0.05)


def test_secrets_are_found_and_masked(spark, odd_docs, no_docs):
    # Keys, card numbers and addresses made up for the test.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(i, f'the river token = "{key}" and more', key) for i, key in enumerate(keys)]
    rows += [(100 + i, f"call {4000000000000000 + i} or write name.{i}@mail7.example.com now", None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    forest = secret_scan.train_forest(secret_scan.labelled_by_format(docs.where("doc_id % 2 = 0")))
    for r in secret_scan.scan(docs, forest).withColumn("masked", secret_scan.redact(F.col("text"), F.col("secrets"))).collect():
        assert [s["token"] for s in r["secrets"]] == ([r["key"]] if r["key"] else [])
        assert r["masked"] == (r["text"].replace(r["key"], secret_scan.MASK) if r["key"] else r["text"])
    assert all(not r["secrets"] for r in secret_scan.scan(odd_docs, forest).collect())
    assert secret_scan.scan(no_docs, forest).count() == 0
    assert secret_scan.labelled_by_format(no_docs).count() == 128


def test_secrets_next_to_their_names_and_without_any(spark, no_docs):
    # Keys made up for the test.
    key = hashlib.sha1(b"made up").hexdigest()
    code, cloud = "ghp_" + key[:36], "AKIA" + key[:16].upper()
    texts = [(f"API_TOKEN={code}", code), (f"see example.org/?token={key}&page=2", key), (f"GITHUB_API_TOKEN_2={key}", key), (f"we found {cloud} there", cloud)]
    forest = secret_scan.train_forest(secret_scan.labelled_by_format(no_docs))
    for r in secret_scan.scan(spark.createDataFrame(texts, "text string, key string"), forest).collect():
        assert [s["token"] for s in r["secrets"]] == [r["key"]]


def test_short_passwords_are_found_and_placeholders_left(spark, no_docs):
    # Passwords made up for the test.
    texts = [
        ('password = "Xk9!pQ2z"', ["Xk9!pQ2z"]), ("db_password: 'mW4,tR8;vB'", ["mW4,tR8;vB"]), ("PWD=Hq7#Lz2pT9 then", ["Hq7#Lz2pT9"]),
        ("connect with api_key=Zt5Rk8Wq2M&page=2", ["Zt5Rk8Wq2M"]), ('secret: "aB3$aB3$xYz19kLmN20pQrS"', ["aB3$aB3$xYz19kLmN20pQrS"]),
        ("password: required", []), ("the password is given by post", []), ("password = changeme", []), ("A token: something small", []),
        ("Secretary: Johnson", []), ('passwords "" or \'\'', []),
    ]
    forest = secret_scan.train_forest(secret_scan.labelled_by_format(no_docs))
    rows = secret_scan.scan(spark.createDataFrame(texts, "text string, wanted array<string>"), forest)
    for r in rows.withColumn("masked", secret_scan.redact(F.col("text"), F.col("secrets"))).collect():
        assert [s["token"] for s in r["secrets"]] == r["wanted"], r["text"]
        assert all(secret not in r["masked"] for secret in r["wanted"])
