import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumbung.llm.encoder import TokenEncoder
from lumbung.llm.packing import pack
from lumbung.llm.storage import scratch_path
from lumbung.llm.token_cache import count_tokens


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name, odd_texts):
    texts = [text or "" for text in odd_texts]
    wanted = [e.ids for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]
    encoder = TokenEncoder(path(name))
    for _ in range(2):  # the second time from memory
        assert [row.tolist() for row in encoder.ids([text.encode() for text in texts])] == wanted


def test_sentencepiece_ids(odd_texts):
    import sentencepiece

    texts = [text or "" for text in odd_texts]
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    got = TokenEncoder(path("piece_bpe_32k.model")).ids([text.encode() for text in texts])
    assert [row.tolist() for row in got] == model.encode(texts)


def test_counts_come_from_the_cache_the_second_time(spark, odd_docs, odd_texts, no_docs):
    cache = scratch_path(spark, "cache")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for _ in range(2):
        rows = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(odd_docs, path("word_bpe_49k.json"), cache, True).collect()}
        assert rows == {
            i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd_texts)
        }
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() == len({" ".join((t or "").split(" ")).strip(" \t\n") for t in odd_texts})
    assert count_tokens(no_docs, path("word_bpe_49k.json"), cache).count() == 0


def test_packed_pieces_rebuild_every_document(spark, odd_docs, odd_texts, no_docs):
    window = 128
    rows = pack(odd_docs, path("byte_bpe_50k.json"), window=window, grain=16).collect()
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and len(documents.setdefault(r["doc_id"], [])) == r["start"]
        documents[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert documents == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd_texts)}
    for number, pieces in sequences.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == window or number == max(sequences)
    assert pack(no_docs, path("byte_bpe_50k.json")).count() == 0


def test_windows_follow_the_targets(spark):
    # Made-up texts: two sources with as many tokens each.
    rows = [(i, " a" * 500, "left" if i % 2 else "right") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = pack(docs, path("byte_bpe_50k.json"), window=400, grain=20, targets={"left": 3, "right": 1}).collect()
    share = {}
    for r in pieces:
        share.setdefault(r["sequence_id"], [0, 0])[r["doc_id"] % 2] += r["length"]
    early = [share[i] for i in range(40)]
    assert all(abs(left - 300) <= 40 for _, left in early)
    assert sum(map(sum, share.values())) == 80 * 501


def test_checksum_of_ids_matches_zlib(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(bytearray(b"\x01\0\0\0"),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(b"\x01\0\0\0")


def test_a_source_with_a_target_always_has_its_own_queue(spark):
    rows = [(i, "a b c d e f g h " * 20, f"s{i % 300}") for i in range(900)] + [(900 + i, "x y z " * 400, "rare") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack(docs, path("byte_bpe_50k.json"), window=512, targets={"rare": 0.5}, queues=8)
    first = pieces.where("sequence_id < 4").groupBy((F.col("doc_id") >= 900).alias("rare")).agg(F.sum("length").alias("n"))
    assert {row.rare: row.n for row in first.collect()}[True] >= 500
    with pytest.raises(ValueError, match="have targets"):
        pack(docs, path("byte_bpe_50k.json"), targets={f"s{i}": 1.0 for i in range(9)}, queues=8)
