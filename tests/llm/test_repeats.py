import random

from lumbung.llm.repeats import drop_repeats


def removed(texts, length):
    """Brute force: every string of every earlier document."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + length] = b"\1" * length
        seen.update(windows)
        kept = bytes(byte for byte, x in zip(data, gone) if not x)
        out[doc_id] = (len(data), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), kept)
    return out


def test_removals_match_brute_force(spark, odd_docs, odd_texts, no_docs):
    rows = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeats(odd_docs).collect()}
    assert rows == removed(dict(enumerate(odd_texts)), 50)
    assert drop_repeats(no_docs).count() == 0


def test_shared_passages_of_any_offset(spark):
    draw = random.Random(8)
    passages = ["".join(draw.choice("abcé \n") for _ in range(draw.randint(30, 200))) for _ in range(12)]
    texts = {}
    for i in range(150):
        parts = [draw.choice(passages)[draw.randint(0, 9) :] if draw.random() < 0.6 else "".join(draw.choice("abcde") for _ in range(70)) for _ in range(4)]
        texts[i * 7 % 1009] = "".join(parts) + ("x" * 130 if i % 9 == 0 else "")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    rows = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeats(docs).collect()}
    assert rows == removed(texts, 50)
