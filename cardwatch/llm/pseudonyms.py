"""Replaces personal data by keyed pseudonyms of the same format.

Each value is read as a number among all values of its format, moved by a Feistel permutation of
those numbers, and written back. Within a format no two values share a pseudonym, and one value has
the same pseudonym in every document, so records stay linked. The key can undo it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b, shake_256
from ipaddress import AddressValueError, IPv6Address

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Values with more letters and digits than this are permuted place by place, not as one number.
LONG = 3000
#: No country code begins another, so the digits alone tell where it ends.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permute(number: int, size: int, key: bytes, tweak: str, inverse: bool = False) -> int:
    """The number's place in a keyed permutation of range(size).

    A balanced Feistel network permutes the next even power of two; places outside the range are
    permuted again until they fall within. `tweak` gives each format a permutation of its own.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, length = (1 << half) - 1, -(-half // 8)

    def mixed(i: int, side: int) -> int:
        data = f"{i}:{size}:{tweak}:".encode() + side.to_bytes(length)
        out, block = b"", 0
        while len(out) < length:
            out += blake2b(data + bytes([block]), key=key).digest()
            block += 1
        return int.from_bytes(out[:length]) & mask

    while True:
        left, right = number >> half, number & mask
        if inverse:
            for i in reversed(range(ROUNDS)):
                left, right = right ^ mixed(i, left), left
        else:
            for i in range(ROUNDS):
                left, right = right, left ^ mixed(i, right)
        number = left << half | right
        if number < size:
            return number


def permute_places(places: np.ndarray, sizes: np.ndarray, key: bytes, tweak: str, inverse: bool = False) -> np.ndarray:
    """Like `permute`, for a number given by its places, each below its size; takes time linear in their count.

    Odd and even places take turns: a keyed stream drawn from all of the one side shifts the other.
    """
    sides, limits = [places[::2], places[1::2]], [sizes[::2], sizes[1::2]]
    form = blake2b(tweak.encode() + sizes.tobytes(), key=key).digest()
    for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        side, n = i % 2, limits[i % 2]
        seed = blake2b(bytes([i]) + form + sides[1 - side].tobytes(), key=key).digest()
        shift = np.frombuffer(shake_256(seed).digest(4 * len(n)), "<u4") % n
        sides[side] = (sides[side] + (n - shift if inverse else shift)) % n
    out = np.empty_like(places)
    out[::2], out[1::2] = sides
    return out


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(value: str, digits: str) -> str:
    """The value with its digits replaced in order; separators stay."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in value)


def card_number(value: str, key: bytes, inverse: bool = False) -> str | None:
    """12 to 19 digits whose last is the right check digit, as in the pseudonym."""
    digits = "".join(c for c in value if c.isdigit())
    if not 12 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    size = len(digits) - 1
    moved = f"{permute(int(digits[:-1]), 10**size, key, 'card', inverse):0{size}}"
    return _refill(value, moved + luhn_digit(moved))


def phone_number(value: str, key: bytes, inverse: bool = False) -> str:
    """The digits after the country code, however they are spaced."""
    digits = "".join(c for c in value if c.isdigit())
    code = re.match(COUNTRY_CODE, digits)[0]
    size = len(digits) - len(code)
    return _refill(value, code + f"{permute(int(digits[len(code) :]), 10**size, key, 'phone', inverse):0{size}}")


def local_phone_number(value: str, key: bytes, inverse: bool = False) -> str:
    """Ten digits without a country code; they move as they do after +1, so both spellings stay linked."""
    digits = "".join(c for c in value if c.isdigit())
    return _refill(value, f"{permute(int(digits), 10**10, key, 'phone', inverse):010}")


def social_security_number(value: str, key: bytes, inverse: bool = False) -> str | None:
    """Three, two and four digits. No part is all zeros, and the first is below 900 and not 666."""
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permute(number, 898 * 99 * 9999, key, "ssn", inverse), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _iban_digits(country: str, account: str) -> str:
    """The check digits that belong to a country and an account."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def bank_account(value: str, key: bytes, inverse: bool = False) -> str | None:
    """An IBAN with right check digits, as in the pseudonym; the country and the spaces stay.

    Capitals after the number may look like more groups of it, so the longest valid part counts.
    """
    groups = value.split(" ")
    for n in range(len(groups), 0, -1):
        plain = "".join(groups[:n])
        country, account = plain[:2], plain[4:]
        if len(plain) >= 15 and _iban_digits(country, account) == plain[2:4]:
            moved = letters_and_digits(account, key, inverse)
            new = iter(country + _iban_digits(country, moved) + moved)
            return " ".join(["".join(next(new) for _ in g) for g in groups[:n]] + groups[n:])
    return None


def ip_address(value: str, key: bytes, inverse: bool = False) -> str | None:
    """Four numbers up to 255."""
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 2**32, key, "ip", inverse).to_bytes(4)))


def ip6_address(value: str, key: bytes, inverse: bool = False) -> str | None:
    """An address of at least three written groups; the pseudonym has the usual short spelling."""
    try:
        number = int(IPv6Address(value))
    except AddressValueError:
        return None
    if sum(map(bool, value.split(":"))) < 3:
        return None
    return str(IPv6Address(permute(number, 2**128, key, "ip6", inverse)))


def calendar_date(value: str, key: bytes, inverse: bool = False) -> str | None:
    """A day from 1900 to 2099, as year-month-day, day.month.year or, if only that is a day, month/day/year.

    A month before the day shows only where the day is above 12, so such dates move among themselves.
    Where a day or month is written with one digit, neither gets a leading zero in the pseudonym.
    """
    parts = re.split(r"[-./]", value)
    year_first = len(parts[0]) == 4
    year, month, day = map(int, parts if year_first else parts[::-1])
    month_first = "/" in value and month > 12
    if month_first:
        month, day = day, month
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    while True:
        number = permute(number, DAYS, key, "date", inverse)
        moved = date.fromordinal(number + FIRST_DAY)
        if not month_first or moved.day > 12:
            break
    width = min(map(len, parts))
    new = [f"{moved.year:04}", f"{moved.month:0{width}}", f"{moved.day:0{width}}"]
    if year_first:
        return "-".join(new)
    mark = "/" if "/" in value else "."
    return mark.join([new[1], new[2], new[0]] if month_first else new[::-1])


def letters_and_digits(value: str, key: bytes, inverse: bool = False, letters: int = 26) -> str:
    """Each letter gives a letter (of the first `letters`) and each digit a digit; case and the rest stay.

    Values that differ only in case have pseudonyms that differ only in case.
    """
    if len(value) > LONG:
        chars = np.frombuffer(value.encode("utf-32-le"), "<u4")
        upper = (chars >= ord("A")) & (chars <= ord("Z"))
        digit, letter = (chars >= ord("0")) & (chars <= ord("9")), upper | (chars >= ord("a")) & (chars <= ord("z"))
        moving = digit | letter
        if moving.sum() > LONG:
            first = np.where(digit, ord("0"), np.where(upper, ord("A"), ord("a"))).astype("<u4")[moving]
            sizes = np.where(digit, 10, letters).astype("<u4")[moving]
            shape = np.where(digit, ord("9"), np.where(letter, ord("a"), chars)).astype("<u4").tobytes().decode("utf-32-le")
            new = chars.copy()
            new[moving] = first + permute_places(chars[moving] - first, sizes, key, shape, inverse)
            return new.tobytes().decode("utf-32-le")
    folded = [c.lower() if c.isascii() else c for c in value]
    sizes = [10 if "0" <= c <= "9" else letters if "a" <= c <= "z" else 1 for c in folded]
    number, size = 0, 1
    for c, n in zip(folded, sizes, strict=True):
        number = number * n + (0 if n == 1 else ord(c) - ord("0" if n == 10 else "a"))
        size *= n
    shape = "".join("9" if n == 10 else "a" if n > 1 else c for c, n in zip(folded, sizes, strict=True))
    number = permute(number, size, key, shape, inverse)
    out = []
    for c, old, n in zip(reversed(folded), reversed(value), reversed(sizes), strict=True):
        number, digit = divmod(number, n)
        new = c if n == 1 else chr(ord("0" if n == 10 else "a") + digit)
        out.append(new.upper() if old.isascii() and old.isupper() else new)
    return "".join(reversed(out))


def email_address(value: str, key: bytes, inverse: bool = False) -> str | None:
    """Everything but the last part of the domain."""
    if "@" not in value:
        return None
    head, dot, last = value.rpartition(".")
    return letters_and_digits(head, key, inverse) + dot + last


def secret(value: str, key: bytes, inverse: bool = False) -> str:
    """A long hexadecimal token. Its digits and letters stay such, so it remains hexadecimal."""
    return letters_and_digits(value, key, inverse, letters=6)


def access_key(value: str, key: bytes, inverse: bool = False) -> str:
    """A cloud access key; its four leading letters say what it is and stay."""
    return value[:4] + letters_and_digits(value[4:], key, inverse)


def assigned_secret(value: str, key: bytes, inverse: bool = False) -> str:
    """What is assigned to a password or the like; the name before it stays."""
    head = re.match(r"[\w-]+[\"']?\s*[=:]\s*[\"']?", value)[0]
    return head + letters_and_digits(value[len(head) :], key, inverse)


def bearer_token(value: str, key: bytes, inverse: bool = False) -> str:
    """The token of an authorization header; the word before it stays."""
    head = re.match(r"\w+\s+", value)[0]
    return head + letters_and_digits(value[len(head) :], key, inverse)


Pseudonym = Callable[[str, bytes, bool], str | None]
#: Names of secrets and the sign after them. "secret" is an ordinary word as well: where a colon follows it in
#: a sentence, only a value with a digit counts.
SECRET_NAME = (
    r"(?:(?i:password|passwd|pwd|api[_-]?key|secret[_-]?key|(?:access|auth|refresh)[_-]?token)[\"']?\s*[=:]"
    r"|(?i:secret)(?:[\"']\s*[=:]|\s*=|\s*:(?=\s*[\"']?[^\s\"'<>0-9]*[0-9])))"
)
#: How values are found, and what replaces them; None means that a value isn't valid and stays.
KINDS: dict[str, tuple[str, Pseudonym]] = {
    # A long run of characters without an address is passed over at once, not tried from each of them.
    "email": (r"[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}|[\w.%+-]{64,}+", email_address),
    "secret": (r"(?<![^\W_])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![^\W_])", secret),
    "access key": (r"(?<![^\W_])AKIA[A-Z0-9]{16}(?![^\W_])", access_key),
    "password": (SECRET_NAME + r"\s*[\"']?[^\s\"'<>]{5,}[^\s\"'<>.,;:!?)]", assigned_secret),
    "token": (r"(?<![^\W_])(?i:bearer)\s+(?=[^\s0-9]*[0-9])[\w.~+/-]{15,}[\w~+/-]=*", bearer_token),
    "phone": (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)", phone_number),
    "local phone": (r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\w-]|\.\d)", local_phone_number),
    "social security": (r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-]|\.\d)", social_security_number),
    "bank account": (r"(?<![^\W_])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![^\W_])", bank_account),
    "date": (r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\1\d{4})(?![\w/-]|\.\d)", calendar_date),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![^\W_]|\.\d)", ip_address),
    "ip6": (r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", ip6_address),
    "card": (r"(?<![\w.-])\d(?:[ -]?\d){11,18}(?![^\W_]|[.-]\d)", card_number),
}


@lru_cache(maxsize=1)
def _finders() -> list[tuple[str, re.Pattern[str], Pseudonym]]:
    return [(kind, re.compile(pattern), make) for kind, (pattern, make) in KINDS.items()]


def pseudonymize(text: str, key: bytes, inverse: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with its personal data replaced, and kind, start and end of each value in the result."""
    # What a kind can't do without is found much faster than the kind; the others need a digit.
    digit = re.search(r"\d", text) is not None
    colon = ":" in text
    possible = {"email": "@" in text, "access key": "AKIA" in text, "password": colon or "=" in text, "phone": "+" in text, "ip6": colon}
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, make in _finders():
        if not possible.get(kind, digit):
            continue
        for match in pattern.finditer(text):
            new = make(match[0], key, inverse)
            if new is not None:
                found.append((match.start(), match.end(), kind, new))
    parts, spans, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(found, key=lambda f: (f[0], -f[1])):
        if start < at:  # within a value that is replaced already
            continue
        parts += [text[at:start], new]
        length += start - at
        spans.append((kind, length, length + len(new)))
        at, length = end, length + len(new)
    return "".join([*parts, text[at:]]), spans


def pseudonymize_documents(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, the text's personal data replaced, and a column `personal_data`.

    That column lists kind, start and end of each value in the new text; it takes the place of one
    with the same name. A null text stays null and lists nothing. Rows are handled one by one, so
    repeated rows give equal results and the order of rows does not matter.
    """

    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def replace(texts: pa.Array) -> pa.Array:
        def rows() -> Iterator[tuple[str | None, list[dict[str, object]]]]:
            for value in texts:
                value = value.as_py()
                new, spans = (None, []) if value is None else pseudonymize(value, key)
                yield new, [{"kind": k, "start": a, "end": b} for k, a, b in spans]

        new, spans = zip(*rows(), strict=True) if len(texts) else ((), ())
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(spans, pa.list_(kind))], ["text", "spans"])

    found = "_replaced"
    while found in docs.columns:
        found += "_"
    rows = docs.withColumn(found, replace(text))
    return rows.withColumns({text: F.col(f"{found}.text"), "personal_data": F.col(f"{found}.spans")}).drop(found)
