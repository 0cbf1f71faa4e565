"""Documents drawn to resemble a target: importance resampling over hashed words and word pairs.

Words and pairs of neighbouring words fall into buckets. A bucket weighs the more, the more often
it occurs in the target texts than in the documents; documents are drawn by their mean weight and a
random term. Texts repeat many lines, so a text is taken as its lines: the features of a distinct
line are counted once and multiplied by its occurrences, and the pairs that span two lines are
added separately.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.operators.ordering import numbered
from playstats.sources.scratch import stored

#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Words that a document needs to be drawn.
LEAST_WORDS = 20
#: Per cent of those documents to draw.
SHARE = 25
#: Texts or lines whose features are counted at once.
CHUNK = 500

# ASCII letters in lower case, digits, line ends and all bytes beyond ASCII; a space for the rest.
_PLAIN = bytes(
    b if b >= 0x80 or b == 0x0A or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


class _Lines:
    """The distinct lines of some texts, their occurrences, and their hashed features."""

    def __init__(self, texts: Iterable[str | None]):
        distinct: dict[bytes, int] = {}
        line, text_of = [], []
        for i, text in enumerate(texts):
            for found in (text or "").encode().translate(_PLAIN).split(b"\n"):
                if found and not found.isspace():
                    line.append(distinct.setdefault(found, len(distinct)))
                    text_of.append(i)
        self.distinct = list(distinct)
        #: For every line with words, in order of the texts: its distinct line and its text.
        self.line, self.text = np.array(line, np.int64), np.array(text_of, np.int64)
        #: Lines that the next line of the same text follows.
        self.followed = np.flatnonzero(self.text[1:] == self.text[:-1])


def _buckets(lines: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and pair within the lines, the line of each, and words per line."""
    words: list[bytes] = []
    lengths = []
    for line in lines:
        found = line.split()
        words += found
        lengths.append(len(found))
    hashes = list(map(crc32, words))
    # The hash of a pair goes on from the hash of its first word.
    pairs = list(map(crc32, [b" " + w for w in words[1:]], hashes))
    owner = np.repeat(np.arange(len(lines)), lengths)
    within = owner[1:] == owner[:-1]
    found = np.concatenate([np.array(hashes, np.int64), np.array(pairs, np.int64)[within]])
    return found % buckets, np.concatenate([owner, owner[1:][within]]), np.array(lengths, np.int64)


def _seams(lines: _Lines) -> list[bytes]:
    """The pairs of words that span two lines: last word of the one, first word of the next."""
    ends = [(line.split(None, 1)[0], line.rsplit(None, 1)[-1]) for line in lines.distinct]
    return [
        ends[a][1] + b" " + ends[b][0]
        for a, b in zip(lines.line[lines.followed], lines.line[lines.followed + 1], strict=True)
    ]


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK):
            lines = _Lines(batch.iloc[i : i + CHUNK, 0])
            seams = Counter(_seams(lines))
            yield pd.DataFrame(
                {
                    "segment": [b" ".join(line.split()) for line in lines.distinct] + list(seams),
                    "seam": [False] * len(lines.distinct) + [True] * len(seams),
                    "n": [*np.bincount(lines.line, minlength=len(lines.distinct)), *seams.values()],
                }
            )


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of all texts (the only column) fall into each bucket.

    Every distinct line is counted once, wherever it occurs, and so is every pair across lines.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            seams = batch[batch["seam"]]
            pairs = np.fromiter(map(crc32, seams["segment"]), np.int64, len(seams)) % buckets
            np.add.at(total, pairs, seams["n"].to_numpy())
            lines = batch[~batch["seam"]]
            for i in range(0, len(lines), CHUNK):
                chunk = lines.iloc[i : i + CHUNK]
                found, owner, _ = _buckets(list(chunk["segment"]), buckets)
                np.add.at(total, found, chunk["n"].to_numpy()[owner])
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    segments = texts.mapInPandas(_segments, "segment binary, seam boolean, n long")
    distinct = segments.groupBy("segment", "seam").agg(F.sum("n").alias("n"))
    counts = distinct.mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    # At most one row per bucket.
    for bucket, n in counts.collect():
        total[bucket] = n
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents.

    Every bucket counts as found once more than it was, so none is impossible.
    """
    of_documents = int(documents.sum()) + len(documents)
    of_target = int(target.sum()) + len(target)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    ratios = ((t + 1) * of_documents / ((s + 1) * of_target) for s, t in pairs)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weighed(texts: pd.Series, gain: np.ndarray) -> pd.DataFrame:
    lines = _Lines(texts)
    found, owner, words = _buckets(lines.distinct, len(gain))
    of_line = np.zeros(len(words), np.int64)
    np.add.at(of_line, owner, gain[found])
    seams = _seams(lines)
    of_seam = gain[np.fromiter(map(crc32, seams), np.int64, len(seams)) % len(gain)]
    n_words, total = np.zeros((2, len(texts)), np.int64)
    np.add.at(n_words, lines.text, words[lines.line])
    np.add.at(total, lines.text, of_line[lines.line])
    np.add.at(total, lines.text[lines.followed], of_seam)
    features = np.maximum(2 * n_words - 1, 0)
    return pd.DataFrame(
        {"n_words": n_words, "n_features": features, "weight": total // np.maximum(features, 1)}
    )


_WEIGHED = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
)


def _chance(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed only."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def with_ranks(
    docs: DataFrame,
    target: DataFrame,
    share: int = SHARE,
    seed: int = 7,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Per document: ``doc_id, n_words, n_features, weight, score, rank``.

    ``weight`` is the mean gain of its words and pairs, ``score`` adds the draw. Of the documents
    with at least ``least_words`` words, the ``share`` per cent with the highest scores are drawn:
    they have ranks from 1, ties going to the smaller ``doc_id``; all others have a NULL rank.

    Whole texts are read; NULL and empty ones have no features and a weight of 0. Documents without
    an id are drawn by one and the same chance. Repeated rows are rows of their own. Both tables
    may be empty; other columns are not read.
    """
    gain = gains(
        feature_counts(docs.select("text"), buckets), feature_counts(target.select("text"), buckets)
    )

    @F.pandas_udf(_WEIGHED)
    def weighed(texts: pd.Series) -> pd.DataFrame:
        chunks = [_weighed(texts[i : i + CHUNK], gain) for i in range(0, len(texts), CHUNK)]
        return pd.concat(chunks, ignore_index=True)

    eligible = F.col("w.n_words") >= least_words
    score = F.col("w.weight") + _chance(F.col("doc_id"), seed)
    scored = stored(
        docs.select("doc_id", weighed(F.col("text")).alias("w")).select(
            "doc_id", "w.*", score.alias("score"), eligible.alias("eligible")
        )
    )
    # Documents that cannot be drawn come last, so the positions of the others are their ranks.
    order = F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")
    placed = numbered(scored, *order, to="rank")
    drawn = scored.agg(F.count_if("eligible")).first()[0] * share // 100
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("eligible")


def resampled(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The documents that :func:`with_ranks` draws, with all their columns."""
    drawn = with_ranks(docs, target, **settings).where("rank is not null")
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")
