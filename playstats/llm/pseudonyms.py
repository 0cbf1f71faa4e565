"""Pseudonyms that keep the format of private values.

Every value found is permuted among the values of its own format by a keyed Feistel network: a
card number becomes another valid card number, a date another date, an address another address.
Equal values get equal pseudonyms in all documents, different ones stay different, and nothing
needs to be looked up or stored. No value keeps its place.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from hashlib import blake2b
from itertools import chain
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROUNDS = 8
# Letters and digits permuted at once.
_BLOCK = 64
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # up to the end of 2099

_PRIVATE = re.compile(
    r"""(?P<email>(?<![\w.%+-])[\w.%+-]+(?=@\w[\w-]*(?:\.\w[\w-]*)+))
      | (?P<secret>\bAKIA[0-9A-Z]{16}\b
          | (?i:\b(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?)[^\s"']{8,})
      | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)
      | (?<![\w-])(?P<date>\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?![\w-])
      | (?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?![\w])
      | (?<![\w.])(?P<phone>\+\d{1,3}[ ./-]?(?:\(\d{1,5}\)|\d)(?:[ ./-]?\d){5,12})(?!\w)""",
    re.VERBOSE,
)


class Permutation:
    """A keyed permutation of tuples of digits, each digit with its own base."""

    def __init__(self, key: bytes):
        self.key = key

    def _noise(self, kind: str, turn: int, sizes: tuple[int, int], value: int) -> int:
        text = f"{kind} {turn} {sizes} {value}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=32).digest(), "big")

    def __call__(self, kind: str, digits: Sequence[int], bases: Sequence[int]) -> list[int]:
        """The next tuple in a secret order, so that no tuple is mapped to itself."""
        half = len(bases) // 2
        sizes = prod(bases[:half]), prod(bases[half:])
        number = 0
        for digit, base in zip(digits, bases, strict=True):
            number = number * base + digit
        sides = list(divmod(number, sizes[1]))
        for turn in range(_ROUNDS):
            a = turn % 2
            sides[a] = (sides[a] + self._noise(kind, turn, sizes, sides[1 - a])) % sizes[a]
        sides = list(divmod((sides[0] * sizes[1] + sides[1] + 1) % prod(sizes), sizes[1]))
        for turn in reversed(range(_ROUNDS)):
            a = turn % 2
            sides[a] = (sides[a] - self._noise(kind, turn, sizes, sides[1 - a])) % sizes[a]
        number = sides[0] * sizes[1] + sides[1]
        result = []
        for base in reversed(bases):
            number, digit = divmod(number, base)
            result.append(digit)
        return result[::-1]


_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _characters(permute: Permutation, kind: str, text: str) -> str:
    """Letters and digits become others of their class; all else stays in place."""
    classes = [next((a for a in _ALPHABETS if c in a), None) for c in text]
    held = [(c, a) for c, a in zip(text, classes, strict=True) if a]
    if not held:
        return "x" * len(text)
    # Long values are permuted block by block; each block has an order of its own.
    blocks = [held[i : i + _BLOCK] for i in range(0, len(held), _BLOCK)]
    new = chain.from_iterable(
        permute(f"{kind} {i}" if i else kind, [a.index(c) for c, a in b], [len(a) for _, a in b])
        for i, b in enumerate(blocks)
    )
    return "".join(a[next(new)] if a else c for c, a in zip(text, classes, strict=True))


def _check_sum(digits: str) -> int:
    """The sum that is a multiple of ten for valid card numbers (Luhn)."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled)


def _card_length(text: str) -> int:
    """Length of the longest valid card number that ``text`` begins with, in whole groups of digits."""
    for group in reversed(list(re.finditer(r"\d+", text))):
        digits = re.sub(r"\D", "", text[: group.end()])
        if len(digits) >= 13 and _check_sum(digits) % 10 == 0:
            return group.end()
    return 0


def _card(permute: Permutation, text: str) -> str:
    digits = re.sub(r"\D", "", text)
    body = _characters(permute, "card", digits[:-1])
    new = iter(body + str(-_check_sum(body + "0") % 10))
    return re.sub(r"\d", lambda _: next(new), text)


def _date(permute: Permutation, text: str) -> str | None:
    layout = "%Y-%m-%d" if "-" in text else "%d.%m.%Y"
    try:
        day = dt.datetime.strptime(text, layout).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:  # until the permutation of 271 by 271 numbers meets a day again
        high, low = permute("date", divmod(day, 271), (271, 271))
        day = high * 271 + low
        if day < _DAYS:
            return dt.date.fromordinal(day + _FIRST_DAY).strftime(layout)


def _address(permute: Permutation, text: str) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute("address", parts, [256] * 4)))


def _secret(permute: Permutation, text: str) -> str:
    start = 4 if text.startswith("AKIA") else re.match(r"\w+\s*[=:]\s*[\"']?", text).end()
    return text[:start] + _characters(permute, "secret", text[start:])


def pseudonymised(text: str | None, permute: Permutation) -> tuple[str | None, int]:
    """The text with all private values replaced, and their number."""
    if text is None:
        return None, 0
    parts, count, done, at = [], 0, 0, 0
    while match := _PRIVATE.search(text, at):
        kind, value, at = match.lastgroup, match[0], match.end()
        if kind == "card":
            # Other numbers may stand before or after it: an amount, a security code, an expiry date.
            length = _card_length(value)
            if not length:
                at = match.start() + re.match(r"\d+", value).end()
                continue
            value, at = value[:length], match.start() + length
            changed = _card(permute, value)
        elif kind == "date":
            changed = _date(permute, value)
        elif kind == "address":
            changed = _address(permute, value)
        elif kind == "secret":
            changed = _secret(permute, value)
        elif kind == "phone":
            changed = value[:2] + _characters(permute, "phone", value[2:])
        else:
            changed = _characters(permute, "email", value)
        if changed is not None:
            parts += text[done : match.start()], changed
            count, done = count + 1, at
    return "".join([*parts, text[done:]]), count


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace private values in a text column, and add their number as ``n_private``.

    Found are e-mail names, telephone numbers with a country code, card numbers with a valid check
    digit, dates from 1900 to 2099, IPv4 addresses, and secrets (access keys, and values after
    words such as ``password=``). Numbers that fail their check stay as they are. Whoever has the
    ``key`` can undo the replacement, so keep it apart from the texts. NULL stays NULL. Other
    columns pass through; one called ``n_private`` is replaced.
    """
    permute = Permutation(blake2b(key.encode(), digest_size=32).digest())
    changed_type = T.StructType(
        [T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())]
    )

    @F.pandas_udf(changed_type)
    def changed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymised(t, permute) for t in texts], columns=["text", "n"])

    found = docs.drop("n_private").withColumn("__changed", changed(F.col(text)))
    return found.withColumns(
        {text: F.col("__changed.text"), "n_private": F.col("__changed.n")}
    ).drop("__changed")
