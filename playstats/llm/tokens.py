"""Byte-pair encoding and decoding with a given vocabulary, by forced boundaries.

Two bytes that stand side by side in no token of the vocabulary always belong to different tokens.
So a text is cut there, besides the cuts that the vocabulary's split pattern makes, and every
fragment is encoded on its own. Fragments are short and repeat, so most are looked up, and the work
for a text grows with its length, also where it has no white space.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies split texts: contractions, words, numbers, symbols and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for ASCII texts, where the standard library is faster.
_ASCII_PIECES = re.compile(
    SPLIT.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"),
    re.ASCII,
)
#: Encoded pieces that a process remembers: those used last.
REMEMBERED = 600_000
#: Bytes from which a fragment's places to join are kept in a queue.
LONG = 500
#: Texts encoded at once.
CHUNK = 500
#: A rule to join two tokens is a number: its rank, then the new token in the low bits.
_TOKEN = (1 << 32) - 1
_NO_RULE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: its own where it can be printed."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def _unsettled() -> re.Pattern:
    """Finds characters that Unicode may still define: libraries differ in what they count as."""
    open_points = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    starts = [c for before, c in pairwise([-2, *open_points]) if c != before + 1]
    ends = [c for c, after in pairwise([*open_points, 0x110002]) if after != c + 1]
    ranges = (f"\\U{a:08X}-\\U{b:08X}" for a, b in zip(starts, ends, strict=True))
    return re.compile(f"[{''.join(ranges)}]")


class Encoder:
    """Encodes and decodes texts with a byte-level vocabulary in the JSON format of tokenizers.

    Strings of added tokens are found in the text first, as that format wants it.
    """

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        splitter = parsed["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or parsed["normalizer"]:
            raise ValueError("the vocabulary is not a byte-level one without normalisation")
        if splitter["add_prefix_space"] or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in added
        ):
            raise ValueError("prefix spaces and added tokens with conditions are not supported")
        letters = _byte_letters()
        vocabulary = model["vocab"]
        self.bytes_of = {i: bytes(map(letters.get, token)) for token, i in vocabulary.items()}
        self.joined = {pair for token in self.bytes_of.values() for pair in pairwise(token)}
        self.single = {token[0]: i for i, token in self.bytes_of.items() if len(token) == 1}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {
            (vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b]
            for rank, (a, b) in enumerate(merges)
        }
        self.added = {t["content"]: t["id"] for t in added}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self._pieces = regex.compile(SPLIT)
        self._unsettled = _unsettled()
        self._piece = lru_cache(REMEMBERED)(self._encode_piece)

    def __reduce__(self):
        return Encoder, (self.definition,)

    def encode(self, text: str | None) -> list[int]:
        """The tokens of a text; none for NULL."""
        if not text:
            return []
        ids: list[int] = []
        start = 0
        for found in self._added.finditer(text):
            ids += self._encode_plain(text[start : found.start()])
            ids.append(self.added[found.group()])
            start = found.end()
        return ids + self._encode_plain(text[start:])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of tokens; bytes that are no text become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_PIECES.findall(text)
        if not self._unsettled.search("".join(set(text))):
            return self._pieces.findall(text)
        from tokenizers.pre_tokenizers import ByteLevel

        splitter = ByteLevel(add_prefix_space=False)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]

    def _encode_plain(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._piece, self._split(text))))

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._merged, self.fragments(piece.encode()))))

    def fragments(self, piece: bytes) -> list[bytes]:
        """The piece, cut between all bytes that no token holds side by side."""
        cuts = [i for i, pair in enumerate(pairwise(piece), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in pairwise([0, *cuts, len(piece)])]

    def _merged(self, fragment: bytes) -> tuple[int, ...]:
        """Join neighbours while any may join: the earliest rule first, then the leftmost place."""
        ids = [self.single[b] for b in fragment]
        if len(ids) > LONG:
            return self._merged_long(ids)
        rules = [self.merges.get(pair, _NO_RULE) for pair in pairwise(ids)]
        while rules and (first := min(rules)) != _NO_RULE:
            left = rules.index(first)
            ids[left : left + 2] = [first & _TOKEN]
            del rules[left]
            # The new token has new rules with its neighbours.
            for i in range(max(left - 1, 0), min(left + 1, len(rules))):
                rules[i] = self.merges.get((ids[i], ids[i + 1]), _NO_RULE)
        return tuple(ids)

    def _merged_long(self, ids: list[int]) -> tuple[int, ...]:
        """The same with a queue of places, so that the time stays near the number of bytes."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        waiting: list[tuple[int, int]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(ids)
            if right < len(ids) and (ids[left], ids[right]) in self.merges:
                heapq.heappush(waiting, (self.merges[ids[left], ids[right]], left))

        for left in range(len(ids) - 1):
            offer(left)
        while waiting:
            rule, left = heapq.heappop(waiting)
            right = after[left]
            # Either side may have joined another neighbour since.
            if right >= len(ids) or self.merges.get((ids[left], ids[right])) != rule:
                continue
            ids[left], ids[right] = rule & _TOKEN, -1
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return tuple(i for i in ids if i >= 0)


def read_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return Encoder(file.read())


def with_tokens(
    docs: DataFrame,
    encoder: Encoder,
    text: str = "text",
    to: str = "tokens",
    decoded: str | None = None,
) -> DataFrame:
    """Add the token ids of every whole text; NULL and empty texts have none.

    With ``decoded``, also add the text that the tokens decode to under that name. Other columns
    pass through; those named like an added column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (to, decoded)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                # Few rows at a time, so that only their tokens are in memory.
                rows = batch.slice(start, CHUNK)
                ids = [shared.value.encode(t) for t in rows.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                columns = [*rows.columns, pa.ListArray.from_arrays(ends, flat)]
                if decoded:
                    columns.append(pa.array([shared.value.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*docs.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema = schema.add(decoded, T.StringType())
    names = schema.names
    return docs.mapInArrow(encoded, schema)


def with_decoded(docs: DataFrame, encoder: Encoder, tokens: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the text of the token ids in every row; NULL counts as no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.pandas_udf(T.StringType())
    def decoded(ids: pd.Series) -> pd.Series:
        decode = shared.value.decode
        return pd.Series([decode(() if i is None else i.tolist()) for i in ids], dtype=object)

    return docs.withColumn(to, decoded(F.col(tokens)))
