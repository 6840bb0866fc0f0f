"""Rows that the tests of text operators share; all texts are made up for the tests."""

import random

import pytest

WORDS = "river stone cloud amber velvet lantern orchid harbor meadow copper timber falcon glacier pepper violin anchor".split()
SCHEMA = "doc_id long, text string, source string, lang string, component long, node long, ids string"


def made_up(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def sentence():
    """A function from a seed and a length to a text of random words."""
    return made_up


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, copies, near copies, other scripts, one long text."""
    base = made_up(1, 300)
    return [
        None, "", " \t\n", "one", "Two words", base, base, base.upper(), base + " tail", base.replace("river", "delta", 1),
        made_up(2, 60), made_up(3, 60), "ÉTÉ Straße ΣΑΣ  \n x  y", "it's <|endoftext|> the end", "!!! ??? $$$", made_up(4, 20000),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with null sources, and extra columns whose names operators use inside."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", None, i, None, "x") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
