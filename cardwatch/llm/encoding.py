"""Encodes texts with the tokenizers library, asking it about each distinct word once."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardwatch.llm.bpe import byte_letters
from cardwatch.llm.segments import (
    Ids,
    PieceCache,
    Pieces,
    split_byte_level,
    split_words,
    text_batches,
    utf8,
)

#: The steps before and the word pattern of a tokenizer that drops white space and case.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class LibraryEncoder:
    """Equals `Tokenizer.encode(text, add_special_tokens=False).ids`, without truncation or padding.

    Two families of tokenizers are cut into words here and their BPE model is asked about each
    distinct word; texts that hold an added token, and all other tokenizers, go to the library whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [t["content"] for t in spec["added_tokens"]]
        self._letters = np.array([ord(c) for c in byte_letters()], np.uint32)
        self._cache = PieceCache(self._encode_pieces)
        before, steps = spec["pre_tokenizer"] or {}, (spec["normalizer"] or {}).get("normalizers", [])
        parts = before.get("pretokenizers", [])
        self._split = None
        if before.get("type") == "ByteLevel" and not spec["normalizer"] and not before["add_prefix_space"]:
            self._split = split_byte_level
        elif [s["type"] for s in steps] == WORD_NORMALIZERS and parts[0]["pattern"] == {"Regex": WORD_PATTERN}:
            self._split = self._split_folded

    @staticmethod
    def _split_folded(texts: Sequence[str]) -> Pieces:
        # Letter by letter, a capital sigma becomes the same small letter at a word's end as elsewhere.
        return split_words([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts])

    def _encode_pieces(self, pieces: Pieces, which: np.ndarray) -> Ids:
        data, sizes = utf8(pieces, which)
        flat = self._letters[data].tobytes().decode("utf-32-le")
        ends = np.cumsum(sizes).tolist()
        tokenize = self._model.tokenize
        ids = [[t.id for t in tokenize(flat[a:b])] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return Ids(np.fromiter(chain.from_iterable(ids), np.uint32), _offsets(ids))

    def encode(self, texts: Sequence[str]) -> Ids:
        """Ids of every text, as one array with offsets."""
        whole = [i for i, t in enumerate(texts) if not self._split or any(a in t for a in self._added)]
        if not whole:
            return self._cache.ids(self._split(texts))
        other = set(whole)
        done = self._tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)
        by_text = dict(zip(whole, (np.array(e.ids, np.uint32) for e in done), strict=True))
        rest = [i for i in range(len(texts)) if i not in other]
        if rest:
            plain = self._cache.ids(self._split([texts[i] for i in rest]))
            by_text |= {i: plain.ids[a:b] for i, a, b in zip(rest, plain.offsets[:-1], plain.offsets[1:], strict=True)}
        rows = [by_text[i] for i in range(len(texts))]
        return Ids(np.concatenate(rows), _offsets(rows))


def _offsets(rows: list) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder for each worker process, which keeps the words it has met."""
    return LibraryEncoder(tokenizer_json)


def encode_rows(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Ids]]:
    """Slices of the batches with the ids of each row's text, closed by `end_id`; a null text is empty."""
    encoder = library_encoder(tokenizer_json)
    for batch in batches:
        texts = batch.column(text).fill_null("").to_pylist()
        for begin, end in text_batches(texts):
            found = encoder.encode(texts[begin:end])
            ids = np.insert(found.ids, found.offsets[1:], end_id)
            yield batch.slice(begin, end - begin), Ids(ids, found.offsets + np.arange(len(found.offsets)))
