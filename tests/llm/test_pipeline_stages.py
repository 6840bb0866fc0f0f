"""Each stage of the corpus pipeline on small tables; texts and credentials are made up for the tests."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, secrets string, score string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, sentence):
    """A folder with labels and a benchmark."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(77, 12))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, texts):
    """Documents with extra columns whose names the stages use inside."""
    rows = [(doc_id, text, "en", "web", len(text or ""), "mine", "own", "x") for doc_id, text in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def kept(df):
    assert df.columns == [part.split()[0] for part in COLUMNS.split(", ")]
    rows = df.collect()
    assert all((row.secrets, row.score, row.row) == ("mine", "own", "x") for row in rows)
    return sorted(((row.doc_id, row.text) for row in rows), key=str)


def test_poor_text_goes(spark, folder, sentence):
    texts = [(i, sentence(i, 120) if i % 2 else "$$ !! 1 1 1 1 ## " * 9) for i in range(60)]
    found = kept(corpus_pipeline.drop_poor_text(spark, table(spark, texts), folder))
    assert found == sorted([row for row in texts if row[0] % 2], key=str)


def test_one_of_each_group_of_copies_stays(spark, folder, sentence):
    one, other = sentence(1, 200), sentence(2, 200)
    texts = [(5, one), (5, one), (3, one + " tail"), (None, one), (None, other), (None, other), (8, None), (9, "")]
    found = kept(corpus_pipeline.keep_one_near_copy(spark, table(spark, texts), folder))
    assert found == sorted([(3, one + " tail"), (None, other), (8, None)], key=str)


def test_benchmark_text_goes_with_or_without_an_id(spark, folder, sentence):
    leaked = f"{sentence(3, 50)} {sentence(77, 12)} {sentence(4, 50)}"
    texts = [(1, leaked), (None, leaked), (2, sentence(3, 50)), (2, leaked), (None, None)]
    found = kept(corpus_pipeline.drop_benchmark_text(spark, table(spark, texts), folder))
    assert found == sorted([(2, sentence(3, 50)), (None, None)], key=str)


def test_no_part_of_a_secret_stays(spark, folder):
    short, long = "0f1e2d3c4b5a69788796a5b4c3d2e1f0", "0f1e2d3c4b5a69788796a5b4c3d2e1f09f8e7d6c"
    texts = [(1, f'token = "{short}" and secret = "{long}"'), (2, None), (3, "nothing to hide")]
    docs = corpus_pipeline.mask_secrets(spark, table(spark, texts), folder)
    assert kept(docs) == sorted([(1, 'token = "[SECRET]" and secret = "[SECRET]"'), (2, None), (3, "nothing to hide")], key=str)
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0


def test_stages_accept_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).collect() == []
