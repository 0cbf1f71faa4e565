"""Finding benchmark items inside training documents with a generalised suffix automaton.

The automaton holds every run of words of all items. Reading a document word by word, it always
knows the longest run that ends at the current word and occurs in some item, so each document is
read once, whatever the number of items. A run of at least ``WINDOW`` words, or a whole shorter
item, is a hit.

Of a large benchmark, only the items that share a window with some document go into automata. They
are found by hashes of windows, in a filter of fixed size first and in a join then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.staging import stored

#: Words in a row that count as a copy.
WINDOW = 13
#: Words of items held in one automaton; a longer list of items is searched in blocks.
BLOCK_WORDS = 200_000
#: Bits of the filter that rules out most windows of documents: 16 MiB.
FILTER_BITS = 1 << 27
#: A document is contaminated if at least this share of its words is hit.
COVERAGE = 0.05

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_LOWER_OR_SPACE = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz",
)


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and all other characters above them."""
    return text.translate(_LOWER_OR_SPACE).split() if text else []


class Automaton:
    """All runs of words of a list of items, with the items that hold each window."""

    def __init__(self, items: Sequence[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: By state: lengths and items of the windows that end there.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for _, item in items:
            last = 0
            for word in item:
                last = self._append(last, word)
        for name, item in items:
            size = min(window, len(item))
            for state, length in self._states(item):
                if length >= size:
                    holder = self._suffix(state, size)
                    self.ends.setdefault(holder, {}).setdefault(size, set()).add(name)
        self._found: dict[int, list[tuple[int, set[str]]]] = {}
        self._shortest = min((size for e in self.ends.values() for size in e), default=window)

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for ``state``'s runs followed by ``word``, parted from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _append(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _states(self, text: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run that ends there."""
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for word in text:
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                length = lengths[state]
                to = following[state].get(word)
            if to is None:
                length = 0
            else:
                state = to
                length += 1
            yield state, length

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a state's runs."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _windows(self, state: int) -> list[tuple[int, set[str]]]:
        """Lengths and items of all windows that are suffixes of a state's longest run."""
        if state not in self._found:
            found, at = [], state
            while at > 0:
                found += self.ends.get(at, {}).items()
                at = self.link[at]
            self._found[state] = found
        return self._found[state]

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of ``text`` covered by windows, in order and merged, and their items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for end, (state, length) in enumerate(self._states(text), 1):
            if length < self._shortest:
                continue
            for size, names in self._windows(state):
                if size <= length:
                    items |= names
                    start = end - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def _window_hashes(text: list[bytes], size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = len(text) - size + 1
    if n < 1:
        return np.zeros(0, np.int64)
    hashes = pd.util.hash_array(np.array(text, dtype=object))
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        runs ^= runs >> np.uint64(29)
    return runs.view(np.int64)


def _item_windows(text: Column, window: int) -> Column:
    """The size and the hashes of an item's windows."""

    @F.pandas_udf("size int, hashes array<long>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        found = [words(t) for t in texts]
        sizes = [min(window, len(f)) for f in found]
        rows = [np.unique(_window_hashes(f, s)) if s else [] for f, s in zip(found, sizes, strict=True)]
        return pd.DataFrame({"size": sizes, "hashes": rows})

    return hashed(text.cast("binary"))


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """Bits that are set for every ``hash``, as bytes; their number does not grow with the rows."""
    place = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def occurring_items(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """The items that share a window with a document; hardly ever another one, never one less."""
    key = F.xxhash64(item_id, "text")
    hashed = items.select(key.alias("item"), _item_windows(F.col("text"), window).alias("w"))
    windows = stored(hashed.select("item", "w.size", F.explode("w.hashes").alias("hash")))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(windows))

    @F.pandas_udf("array<long>")
    def likely(texts: pd.Series) -> pd.Series:
        rows = []
        for content in texts:
            found = words(content)
            hashes = np.concatenate([np.zeros(0, np.int64), *(_window_hashes(found, s) for s in sizes)])
            place = hashes % FILTER_BITS
            rows.append(np.unique(hashes[bits.value[place >> 3] >> (place & 7) & 1 > 0]))
        return pd.Series(rows)

    met = docs.select(F.explode(likely(F.col(text).cast("binary"))).alias("hash")).distinct()
    found = stored(windows.join(met, "hash", "left_semi").select("item").distinct())
    return items.withColumn("item", key).join(found, "item", "left_semi").drop("item")


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items, at most ``BLOCK_WORDS`` words at a time (a longer item is a block of its own)."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for name, content in rows.toLocalIterator():
        found = words(content)
        if not found:
            continue
        if block and size + len(found) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((name or "", found))
        size += len(found)
    yield block


def _search(automaton: Automaton, text: Column) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<start: int, end: int>>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            found = words(content)
            spans, items = automaton.search(found)
            rows.append((len(found), [{"start": a, "end": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search(text.cast("binary"))


def _covered(spans: Column) -> Column:
    """Words covered by ranges that may overlap."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, s: F.struct(
            F.greatest(done["upto"], s["end"]).alias("upto"),
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0)))
            .alias("words"),
        ),
        lambda done: done["words"],
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Add ``n_words, n_hit, spans, items`` and ``contaminated`` to every document.

    ``spans`` are the hit word ranges, ``items`` the ids (as text, sorted) of the items with a
    window in the document. A document is contaminated if ``coverage`` or more of its words are
    hit. NULL and empty texts have no words and are clean; items without words are ignored, those
    that share an id count as one, and one with a NULL id has the id ``""``. Other columns pass
    through; those named like an added one are replaced.
    """
    found = docs.drop("n_words", "n_hit", "spans", "items", "contaminated")
    items = items.select(item_id, "text")
    # A word and its separator take two bytes or more.
    most_words = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if most_words > 2 * BLOCK_WORDS:
        items = occurring_items(docs, items, text=text, item_id=item_id, window=window)
    names = []
    for i, block in enumerate(_blocks(items, item_id, "text")):
        names.append(f"__found_{i}")
        found = found.withColumn(names[-1], _search(Automaton(block, window), F.col(text)))
    spans = F.concat(*[F.col(f"{n}.spans") for n in names])
    return (
        found.withColumn("n_words", F.col(f"{names[0]}.n_words"))
        .withColumn("spans", spans)
        .withColumn("n_hit", _covered(F.col("spans")))
        .withColumn("items", F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names]))))
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0) & (F.col("n_hit") * (1 / coverage) >= F.col("n_words")),
        )
        .drop(*names)
    )


def cut(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """The text without the given ranges of words, which may overlap."""
    content = text.encode()
    places = [m.span() for m in re.finditer(rb"\S+", content.translate(_LOWER_OR_SPACE))]
    kept, done = [], 0
    for start, end in sorted(spans):
        kept.append(content[done : places[start][0]])
        done = max(done, places[end - 1][1])
    return b"".join([*kept, content[done:]]).decode()


def without_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the ``spans`` that :func:`find_items` reports out of the texts; the other columns stay."""

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [t if t is None else cut(t, [(s["start"], s["end"]) for s in of]) for t, of in zip(texts, spans, strict=True)]
        )

    hit = F.size("spans") > 0
    # Clean texts don't go through Python.
    shorter = remaining(F.when(hit, F.col(text)), F.col("spans"))
    return found.withColumn("__cut", shorter).withColumn(
        text, F.when(hit, F.col("__cut")).otherwise(F.col(text))
    ).drop("__cut")
