"""Byte-level BPE encoding and decoding in batched merge rounds.

The symbols of many words stand in one flat array. Each round ranks every neighbouring pair by a
binary search over the sorted pair keys of the merge table, takes each word's lowest rank and
replaces that pair throughout the word. Words without a known pair are finished and leave the array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.llm.segments import (
    Ids,
    PieceCache,
    ranges,
    split_byte_level,
    text_batches,
    utf8,
)

_NO_MERGE = np.int64(1) << 62
#: Texts are decoded in groups of about so many ids, which bounds the arrays of byte positions.
_IDS_AT_ONCE = 1 << 18


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others, in order, follow from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Encodes as the vocabulary's own library does without special tokens added; decodes back.

    `tokenizer_json` is the content of a tokenizer file with a byte-level BPE model and no normaliser.
    Strings of its added tokens within a text become those tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normaliser is needed")
        vocab: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self._byte_ids = np.array([vocab[c] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._width = np.int64(max([*vocab.values(), *self.added.values()]) + 1)
        keys = np.array([vocab[a] * int(self._width) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        to_byte = {c: b for b, c in enumerate(letters)}
        content = [b""] * int(self._width)
        for token, i in vocab.items():
            content[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            content[i] = token.encode()
        self._content = np.frombuffer(b"".join(content), np.uint8)
        self._sizes = np.array([len(c) for c in content], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        names = sorted(self.added, key=len, reverse=True)
        self._cache = PieceCache(lambda pieces, which: self.merge_words(*utf8(pieces, which)))
        self._marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_MERGE)

    def merge_words(self, data: np.ndarray, sizes: np.ndarray) -> Ids:
        """Ids of words given as one byte array and the number of bytes of each, all at least 1."""
        symbols = self._byte_ids[data]
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_words = [], []
        ranks = np.full(len(symbols), _NO_MERGE)
        ranks[:-1] = self._pair_ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(sizes) - 1] = _NO_MERGE
        while len(symbols):
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(np.append(heads, len(word)))
            least = np.minimum.reduceat(ranks, heads)
            finished = least == _NO_MERGE
            if finished.any():
                out = np.repeat(finished, length)
                done_ids.append(symbols[out])
                done_words.append(word[out])
                symbols, word, ranks = symbols[~out], word[~out], ranks[~out]
                length, least = length[~finished], least[~finished]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(least, length))
            at = _without_overlaps(at)
            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]  # what ends a word still does; all others are ranked anew
            ended = np.append(word[1:] != word[:-1], True)
            changed = at - np.arange(len(at))
            ended[at] = ended[at + 1]
            symbols, word, ended, ranks = symbols[keep], word[keep], ended[keep], ranks[keep]
            for i in (changed, changed[changed > 0] - 1):
                right = np.minimum(i + 1, len(symbols) - 1)
                ranks[i] = np.where(ended[i], _NO_MERGE, self._pair_ranks(symbols[i], symbols[right]))
        ids, words = np.concatenate([[], *done_ids]), np.concatenate([[], *done_words])
        order = np.argsort(words, kind="stable")
        offsets = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(np.bincount(words.astype(np.int64), minlength=len(sizes)), out=offsets[1:])
        return Ids(ids[order].astype(np.uint32), offsets)

    def encode(self, texts: Sequence[str]) -> Ids:
        """Ids of every text, as one array with offsets."""
        if self._marks is None or not any(name in text for text in texts for name in self.added):
            return self._encode_plain(texts)
        parts = [self._marks.split(text) for text in texts]
        flat = [part for text in parts for part in text]
        plain = self._encode_plain(["" if part in self.added else part for part in flat])
        sizes = np.diff(plain.offsets)
        marks = [i for i, part in enumerate(flat) if part in self.added]
        ids = np.insert(plain.ids, plain.offsets[marks], [self.added[flat[i]] for i in marks])
        sizes[marks] = 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Ids(ids.astype(np.uint32), ends[np.concatenate([[0], np.cumsum([len(p) for p in parts])])])

    def _encode_plain(self, texts: Sequence[str]) -> Ids:
        return self._cache.ids(split_byte_level(texts))

    def encode_batches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, Ids]]:
        """encode() for consecutive groups of texts, with the bounds of each group."""
        for begin, end in text_batches(texts):
            yield begin, end, self.encode(texts[begin:end])

    def decode(self, batch: Ids) -> list[str]:
        """The texts of these ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        texts, offsets = [], batch.offsets.astype(np.int64)
        cuts = np.flatnonzero(np.diff(offsets[:-1] // _IDS_AT_ONCE)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), len(offsets) - 1]):
            texts += self._decode_group(batch.ids[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
        return texts

    def _decode_group(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        sizes = self._sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self._content[ranges(self._starts[ids], sizes)].tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in pairwise(ends[offsets].tolist())]


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """In runs of neighbouring places (a pair of equal symbols), keeps the first, third and so on."""
    if not len(at):
        return at
    heads = np.concatenate([[True], np.diff(at) != 1])
    run = np.maximum.accumulate(np.where(heads, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run) % 2 == 0]


@lru_cache(maxsize=2)
def _model(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def encode_column(text: Column | str, tokenizer_json: str) -> Column:
    """The token ids of a text column as an array; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = _model(tokenizer_json)
        parts = [pa.array([], pa.list_(pa.int32()))]
        for _, _, batch in model.encode_batches(texts.fill_null("").to_pylist()):
            ids = pa.array(batch.ids.astype(np.int32))
            parts.append(pa.ListArray.from_arrays(pa.array(batch.offsets.astype(np.int32)), ids))
        return pa.concat_arrays(parts)

    return encode(text)


def decode_column(ids: Column | str, tokenizer_json: str) -> Column:
    """The text that an array column of token ids stands for, special tokens included; null has none."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        flat, offsets = rows.flatten(), np.concatenate([[0], np.cumsum(rows.value_lengths().fill_null(0))])
        values = flat.to_numpy(zero_copy_only=False)
        return pa.array(_model(tokenizer_json).decode(Ids(values, offsets)), pa.string())

    return decode(ids)
