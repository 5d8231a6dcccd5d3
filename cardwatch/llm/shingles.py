"""Sets of word shingles, hashed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardwatch.llm.segments import mixed, span_keys

#: Word separators: space and the control characters from tab to carriage return.
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0xD1B54A32D192ED03)


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins (one more entry for the end); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text its sorted, distinct shingle hashes.

    Words are runs without white space, A-Z in lower case. A text with fewer than `width` words has
    its whole word sequence as one shingle; a text without words has none.
    """
    data = _LOWER[data]
    word = ~_BREAK[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = word[heads]
    inner = heads[heads > 0] - 1
    ends[inner] = word[inner]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    keys = span_keys(data, start, end)
    first = np.searchsorted(start, offsets)
    n = len(keys)
    sums = np.zeros(n, np.uint64)
    for i in range(min(width, n)):  # a shingle's hash depends on the order of its words
        sums[: n - i] = sums[: n - i] * _STEP + keys[i:]
    hashes = mixed(sums)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(hashes[a : b - width + 1]))
        elif b > a:
            whole = b - a
            for key in keys[a:b].tolist():
                whole = (whole * int(_STEP) + key) % 2**64
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
