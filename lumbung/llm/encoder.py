"""Token ids of whole texts from public tokenizer files, fast on repetitive vocabulary.

No token of these vocabularies holds white space after another character, or an ASCII
letter followed by a sign. A text can therefore be cut at such places. Every distinct
piece is encoded once by the tokenizer library and remembered under its hash; the ids
of a text are then gathered with array operations.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

from lumbung.llm.text_arrays import IS_SPACE, SpanHashes, blocks

# White space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000) may share a token with a blank after it.
WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

# How byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_SIGN = (_CODES < 128) & ~_LETTER & ~IS_SPACE

PIECES_KEPT = 1_000_000


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Vocabulary of a byte-level BPE whose ids follow its merges, by bytes; None for any other."""
    split, model = definition.get("pre_tokenizer") or {}, definition["model"]
    if definition.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merges]
    if order != sorted(order):
        return None
    special = {token["content"] for token in definition["added_tokens"]}
    return {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class TokenEncoder:
    """Ids without begin, end or other added tokens; texts are neither cut nor padded.

    `path` names a .json file of the tokenizers library or a .model file of
    sentencepiece. Special strings inside a text are handled as the library does by
    default.
    """

    def __init__(self, path: str):
        self._forget()
        self._special: list[bytes] = []
        self._ranked = None
        self._lower = False
        self._cut = not path.endswith(".model")
        if not self._cut:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._library = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self._library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        self._special = [token["content"].encode() for token in definition["added_tokens"]]
        self._lower = '"Lowercase"' in json.dumps(definition.get("normalizer"))
        if ranks := _byte_level_ranks(definition):
            import tiktoken

            self._ranked = tiktoken.Encoding(
                path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """Ids of each text straight from the tokenizer library."""
        return self._library([text.decode("utf-8", "replace") for text in texts])

    def _remember(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        rows = [self._ranked(piece.decode("utf-8", "replace")) for piece in pieces] if self._ranked else self.encode(pieces)
        count = np.fromiter(map(len, rows), np.int64, len(rows))
        first = len(self._ids) + np.cumsum(count) - count
        flat = np.fromiter((i for row in rows for i in row), np.uint32, int(count.sum()))
        self._ids = np.concatenate([self._ids, flat])
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._first = np.insert(self._first, at, first)
        self._count = np.insert(self._count, at, count)

    def _block(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b"\n".join(texts) + b"\n"
        data = np.frombuffer(joined.lower() if self._lower else joined, np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text_ends = np.cumsum(lengths + 1) - 1
        left, right = data[:-1], data[1:]
        cut = np.zeros(len(data), bool)
        cut[1:] = (~IS_SPACE[left] & IS_SPACE[right]) | (_LETTER[left] & _SIGN[right])
        cut[text_ends] = True
        ends = np.flatnonzero(cut)
        text = np.searchsorted(text_ends, ends)
        starts = np.concatenate([[0], ends[:-1]])
        starts = np.maximum(starts, (text_ends - lengths)[text])
        hashes, where = np.unique(SpanHashes(data)(starts, ends), return_inverse=True)
        if len(self._keys) > PIECES_KEPT:
            self._forget()
        at = np.minimum(np.searchsorted(self._keys, hashes), max(len(self._keys) - 1, 0))
        new = self._keys[at] != hashes if len(self._keys) else np.ones(len(hashes), bool)
        if new.any():
            example = np.zeros(len(hashes), np.int64)
            example[where] = np.arange(len(where))
            raw = data.tobytes()
            chosen = example[new]
            self._remember(hashes[new], [raw[a:b] for a, b in zip(starts[chosen], ends[chosen])])
            at = np.searchsorted(self._keys, hashes)
        first, count = self._first[at][where], self._count[at][where]
        after = np.cumsum(count)
        ids = self._ids[np.repeat(first - after + count, count) + np.arange(int(count.sum()))]
        pieces = np.cumsum(np.bincount(text, minlength=len(texts)))
        return np.split(ids, np.concatenate([[0], after])[pieces[:-1]])

    def _needs_whole(self, text: bytes) -> bool:
        return any(token in text for token in self._special) or WIDE_SPACE.search(text) is not None

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        cut = [i for i, text in enumerate(texts) if self._cut and not self._needs_whole(text)]
        chosen = [texts[i] for i in cut]
        for a, b in blocks(chosen):
            for i, row in zip(cut[a:b], self._block(chosen[a:b])):
                out[i] = row
        for i in sorted(set(range(len(texts))).difference(cut)):
            out[i] = np.array(self.encode([texts[i]])[0], np.uint32)
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a file, loaded once in each worker process."""
    return TokenEncoder(path)
