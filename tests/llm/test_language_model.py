import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lumbung.llm import attention, language_model
from lumbung.llm.encoder import encoder
from lumbung.llm.language_model import score_texts, train_model
from lumbung.llm.storage import stored


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    words = attention.Vocabulary.of(draw.integers(0, 50, 300).astype(float))
    model = {name: value.astype(float) for name, value in attention.start(len(words.first)).items()}
    for level in "123":
        model["out" + level] = draw.normal(size=model["out" + level].shape) * 0.1
    inputs, targets = draw.integers(0, 300, (2, 3, attention.CONTEXT))
    every = np.ones(inputs.shape, bool)
    for name, grad in attention.gradients(model, words, inputs, targets).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses, value = [], model[name][at]
        for step in (1e-4, -1e-4):
            model[name][at] = value + step
            losses.append(-attention.log_probabilities(model, words, attention.digit_biases(model, words), inputs, targets, every).mean())
        model[name][at] = value
        assert math.isclose((losses[0] - losses[1]) / 2e-4, grad[at], rel_tol=1e-4)


def test_untrained_model_is_a_distribution_and_windows_cover_each_token_once():
    counts = np.arange(1.0, 28.0)
    words = attention.Vocabulary.of(counts)
    model = attention.start(len(words.first))
    texts = [np.array(t) for t in ([], [3], list(range(26)) * 7)]
    share = (counts + 0.1) / (counts + 0.1).sum()
    wanted = [np.log10(share[[*t, 26]]).sum() for t in texts]
    assert np.allclose(attention.text_scores(model, words, [t.astype(np.int64) for t in texts], 26), wanted, atol=1e-3)


def test_attention_learns_from_every_token(spark, sentence):
    texts = [sentence(seed, 400) for seed in range(3)] + ["zebra quartz"]
    model, words = train_model(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), tokenizer(), 50257)
    seen = np.unique(np.concatenate(encoder(tokenizer()).ids([t.encode() for t in texts])))
    changed = (model["embed"] != attention.start(len(words.first))["embed"]).any(axis=1)
    assert changed[words.row[seen]].all()


def test_windows_are_stored_in_small_rows(spark, sentence, monkeypatch):
    kept = {}
    monkeypatch.setattr(language_model, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    train_model(spark.createDataFrame([(sentence(1, 4000),)], "text string"), tokenizer(), 50257, rounds=0)
    sizes = [len(r[0]) for r in kept["windows"].select("windows").dropna().collect()]
    assert len(sizes) > 1 and max(sizes) <= 64 * (attention.CONTEXT + 1) * 4


def test_base_scores_and_counts(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    monkeypatch.setattr("lumbung.llm.language_model.COMMON_WORDS", 20)  # the rest is joined
    lower = [[w for w in "".join(c.lower() if c < "\x80" else c for c in t or "").split()] + [None] for t in odd_texts]
    counts = Counter(w for i, words in enumerate(lower) if i % 4 for w in words)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in score_texts(odd_docs, F.col("doc_id") % 4 != 0, tokenizer(), 50257).collect()}
    for i, words in enumerate(lower):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9) and rows[i]["score"] < 0
    assert score_texts(no_docs, F.lit(True), tokenizer(), 50257).count() == 0
    assert score_texts(odd_docs, F.lit(False), tokenizer(), 50257).count() == len(odd_texts)
