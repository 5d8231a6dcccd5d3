"""Cuts whole batches of text into the word-like pieces that BPE tokenizers merge within.

A batch is one flat array of code points. Piece borders follow from character classes, so they are
found with array operations instead of a regular expression per text, and each piece gets a 64-bit
key. Texts repeat words a great deal: callers encode every distinct piece once and look up the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Longer pieces are rare; theirs is a cryptographic key, as a polynomial one can repeat on long input.
LONGEST_KEYED = 64
BATCH_CHARS = 2_000_000
#: An odd multiplier; its powers and their inverses exist modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
#: What may follow an apostrophe that begins a piece.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Ids(NamedTuple):
    """Token ids of several texts in one array; text i has ids[offsets[i]:offsets[i + 1]]."""

    ids: np.ndarray
    offsets: np.ndarray


class Pieces(NamedTuple):
    """Pieces [start, end) of a flat code point array; text i owns pieces first[i]:first[i + 1]."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    n = 0x110000
    classes = np.zeros(n, np.uint8)
    text = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, n)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, text):
            classes[run.start() : run.end()] = kind
    return classes


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads differences over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of the values in each span [start, end), equal for equal spans."""
    size = 1 << max(20, int(len(codes)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one code point array, and where each begins (one more entry for the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return codes, offsets


def _contractions(codes: np.ndarray, cls: np.ndarray, begins: np.ndarray, heads: np.ndarray) -> None:
    """Joins an apostrophe that begins a piece with the letters of a contraction after it."""
    at = np.flatnonzero((codes == ord("'")) & begins)
    at = at[at + 1 < len(codes)]
    at = at[(cls[at + 1] == LETTER) & ~heads[at + 1]]
    ends = np.append(codes, [0, 0])
    inside = np.append(~heads, [False, False])
    taken = np.zeros(len(at), np.int64)
    for tail in CONTRACTIONS:
        hit = ends[at + 1] == ord(tail[0])
        if len(tail) == 2:
            hit &= (ends[at + 2] == ord(tail[1])) & inside[at + 2]
        taken[hit] = len(tail)
    at, taken = at[taken > 0], taken[taken > 0]
    begins[at + 1] = False
    after = at + 1 + taken
    begins[after[after < len(codes)]] = True


def split_byte_level(texts: Sequence[str]) -> Pieces:
    """Pieces of byte-level BPE: a run of letters, of numbers or of other characters, with the space
    before it; contractions; white space otherwise, its last character apart if text follows."""
    codes, offsets = code_points(texts)
    n = len(codes)
    if not n:
        return Pieces(codes, offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64))
    cls = char_classes()[codes]
    heads = np.zeros(n + 1, bool)
    heads[offsets] = True
    tails, heads = heads[1:], heads[:-1]
    space = cls == SPACE
    begins = heads.copy()
    before, here = cls[:-1], cls[1:]
    last = np.zeros(n, bool)
    last[:-1] = space[:-1] & ~space[1:] & ~tails[:-1]
    begins[1:] |= np.where(space[1:], ~space[:-1] | last[1:], (before != here) & (codes[:-1] != 32))
    _contractions(codes, cls, begins, heads)
    start = np.flatnonzero(begins)
    return Pieces(codes, start, np.append(start[1:], n), np.searchsorted(start, offsets))


def split_words(texts: Sequence[str]) -> Pieces:
    """Pieces without white space: a run of letters, one number, a run of others; contractions."""
    codes, offsets = code_points(texts)
    n = len(codes)
    if not n:
        return Pieces(codes, offsets[:0], offsets[:0], np.zeros(len(offsets), np.int64))
    cls = char_classes()[codes]
    heads = np.zeros(n + 1, bool)
    heads[offsets] = True
    heads = heads[:-1]
    begins = heads | (cls == NUMBER)
    begins[1:] |= cls[1:] != cls[:-1]
    _contractions(codes, cls, begins, heads)
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    text = cls[start] != SPACE
    start, end = start[text], end[text]
    return Pieces(codes, start, end, np.searchsorted(start, offsets))


def distinct(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of every distinct piece, one place where it stands, and each piece's number among them."""
    keys = span_keys(pieces.codes, pieces.start, pieces.end)
    for i in np.flatnonzero(pieces.end - pieces.start > LONGEST_KEYED):
        content = pieces.codes[pieces.start[i] : pieces.end[i]].tobytes()
        keys[i] = int.from_bytes(blake2b(content, digest_size=8).digest())
    found, at, number = np.unique(keys, return_index=True, return_inverse=True)
    return found, at, number


class PieceCache:
    """Ids of pieces that were met before, so that each distinct piece is encoded once in a while.

    Starts afresh when it holds `limit` pieces, which bounds its memory.
    """

    def __init__(self, encode: Callable[[Pieces, np.ndarray], Ids], limit: int = 1_500_000) -> None:
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._start = self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def ids(self, pieces: Pieces) -> Ids:
        """The ids of each text: those of its pieces, one after the other."""
        keys, at, number = distinct(pieces)
        if len(self._keys) > self._limit:
            self._clear()
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        if not known.all():
            new = self._encode(pieces, at[~known])
            self._start = np.insert(self._start, place[~known], new.offsets[:-1] + len(self._ids))
            self._size = np.insert(self._size, place[~known], np.diff(new.offsets))
            self._keys = np.insert(self._keys, place[~known], keys[~known])
            self._ids = np.concatenate([self._ids, new.ids.astype(np.uint32)])
            place = np.searchsorted(self._keys, keys)
        place = place[number]
        size = self._size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        return Ids(self._ids[ranges(self._start[place], size)], ends[pieces.first])


def utf8(pieces: Pieces, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen pieces in UTF-8, one after the other, and the number of bytes of each."""
    size = (pieces.end - pieces.start)[which]
    codes = pieces.codes[ranges(pieces.start[which], size)]
    data = np.frombuffer(codes.tobytes().decode("utf-32-le", "replace").encode(), np.uint8)
    width = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
    ends = np.concatenate([[0], np.cumsum(width)])
    return data, np.diff(ends[np.concatenate([[0], np.cumsum(size)])])


def piece_texts(pieces: Pieces, which: np.ndarray) -> list[str]:
    """The chosen pieces as strings."""
    start, size = pieces.start[which], (pieces.end - pieces.start)[which]
    flat = pieces.codes[ranges(start, size)].tobytes().decode("utf-32-le", "surrogatepass")
    cuts = np.concatenate([[0], np.cumsum(size)]).tolist()
    return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] values, then the same for the next, and so on."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(start - ends + size, size)


def text_batches(texts: Sequence[str], chars: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of texts with about so many characters; a longer text stands alone."""
    begin = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > chars:
            yield begin, i
            begin, total = i, 0
        total += len(text)
    if begin < len(texts):
        yield begin, len(texts)
