"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

All arithmetic is in whole numbers, so results are the same on any cluster. The parts at each
position are sorted along a Hilbert curve and cut into flat blocks of neighbours, each stored with
its bounding box and its sum. In every round the distances between entries and box leave a short
list of entries that may be nearest to any part in the block. A block with one such entry moves it
by the stored sum; for the others, a small kernel compares each part with the short list only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.sources.scratch import stored

#: Whole numbers that one unit of a component is divided into.
SCALE = 4096
#: Largest component: beyond it, squared distances would not fit into 64 bits.
LARGEST = 2**14
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Parts in a block.
BLOCK = 128


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of cells (rows of coordinates below ``2**bits``) along a Hilbert curve.

    After J. Skilling, "Programming the Hilbert curve" (2004).
    """
    at = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in at:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (at[0] ^ axis) & low)
            at[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    flips = np.zeros_like(at[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(at[-1] >> level & 1, (1 << level) - 1, 0)
    at ^= flips
    place = np.zeros_like(at[0])
    for level in range(bits - 1, -1, -1):
        for axis in at:
            place = place << 1 | (axis >> level & 1)
    return place


def shortlist(entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Entries that are nearest to some point of the box, ascending; ties go to the first entry.

    The entry nearest to the middle of the box is compared with each other one. How much farther
    away it is can be largest in one corner only; if it is nearer even there, the other goes.
    """
    anchor = np.argmin(((2 * entries - low - high) ** 2).sum(axis=1))
    squares = (entries**2).sum(axis=1)
    apart = entries[anchor] - entries
    farther = squares[anchor] - squares - 2 * np.minimum(low * apart, high * apart).sum(axis=1)
    beaten = (farther < 0) | ((farther == 0) & (anchor < np.arange(len(entries))))
    return np.flatnonzero(~beaten)


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of every point, and the squared distance."""
    squares = ((points[:, None, :] - entries) ** 2).sum(axis=2)
    nearest = squares.argmin(axis=1)
    return nearest, squares[np.arange(len(points)), nearest]


def _points(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, np.int32).reshape(-1, width).astype(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    """Every row of a contiguous array as one binary value."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1] * rows.itemsize)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def _in_parts(batch: pa.RecordBatch, width: int, span: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``key, position, place, part`` of every part of every vector."""
    vectors = batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(lengths), width * PARTS), np.int32)
    inside = np.arange(whole.shape[1]) < lengths[:, None]
    whole[inside] = np.floor(values.astype(np.float64) * SCALE)
    bits = max(1, 62 // width)
    low, high = span
    for position in range(PARTS):
        part = whole[:, position * width : (position + 1) * width]
        scaled = (part - low[position]) * 2.0**bits / (high[position] - low[position] + 1)
        cells = np.clip(scaled, 0, 2**bits - 1).astype(np.int64)[:, :62]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("key"),
                pa.array(np.full(len(part), position, np.int32)),
                pa.array(hilbert_order(cells, bits)),
                _binary(part),
            ],
            ["key", "position", "place", "part"],
        )


def _in_blocks(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Cut sorted parts into blocks of one position each, with box and sum."""
    position = batch.column("position").to_numpy()
    points = _points(b"".join(batch.column("part").to_pylist()), width)
    first = np.flatnonzero(np.diff(position, prepend=-1))
    starts = np.concatenate(
        [np.arange(a, b, BLOCK) for a, b in zip(first, [*first[1:], len(position)], strict=True)]
    )
    ends = np.append(starts, len(position)).astype(np.int32)
    flat = points.astype(np.int32)
    numbers = [np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts), np.add.reduceat(points, starts)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(position[starts]),
            pa.ListArray.from_arrays(pa.array(ends), batch.column("key")),
            pa.array([flat[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            *(_binary(n) for n in numbers),
        ],
        ["position", "keys", "points", "low", "high", "total"],
    )


def _blocks(keyed: DataFrame, width: int, span: np.ndarray) -> DataFrame:
    """All parts of all vectors in stored blocks."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_parts(batch, width, span)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _in_blocks(batch, width)

    key = keyed.schema["key"].dataType
    part = T.StructType().add("key", key).add("position", "integer").add("place", "long").add("part", "binary")
    block = T.StructType().add("position", "integer").add("keys", T.ArrayType(key)).add("points", "binary")
    for name in ("low", "high", "total"):
        block = block.add(name, "binary")
    # The key tells equal parts apart, so that a vector with many copies fills several ranges.
    along = ["position", "place", F.xxhash64("key")]
    sorted_parts = stored(keyed.mapInArrow(parts, part)).repartitionByRange(*along)
    return stored(sorted_parts.sortWithinPartitions("position", "place").mapInArrow(blocks, block))


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moves to the floored mean of the parts nearest to it; unused entries stay."""
    _, _, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Per entry the sum of its parts, then their number.
        found = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                low, high, total = (np.frombuffer(b, np.int64) for b in (row.low, row.high, row.total))
                entries = books[row.position]
                listed = shortlist(entries, low, high)
                if len(listed) == 1:
                    size = len(row.points) // (4 * width)
                    found[row.position, listed[0]] += np.append(total, size)
                    continue
                points = _points(row.points, width)
                nearest, _ = _nearest(points, entries[listed])
                ones = np.ones((len(points), 1), np.int64)
                np.add.at(found[row.position], listed[nearest], np.hstack([points, ones]))
        cells = np.flatnonzero(found)
        yield pd.DataFrame({"cell": cells, "n": found.ravel()[cells]})

    parts = blocks.select("position", "points", "low", "high", "total")
    found = np.zeros((*books.shape[:2], width + 1), np.int64)
    # One row per component of a codebook at most.
    for cell, n in parts.mapInPandas(sums, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        found.flat[cell] = n
    size = found[:, :, -1:]
    return np.where(size > 0, found[:, :, :-1] // np.maximum(size, 1), books)


def _assigned(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``key, position, code, error`` of every part."""
    width = books.shape[2]
    found = T.StructType().add("code", T.ArrayType(T.IntegerType())).add("error", T.ArrayType(T.LongType()))

    @F.pandas_udf(found)
    def codes(position: pd.Series, points: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        rows = []
        for at, block, *box in zip(position, points, low, high, strict=True):
            listed = shortlist(books[at], *(np.frombuffer(b, np.int64) for b in box))
            nearest, squares = _nearest(_points(block, width), books[at][listed])
            rows.append((listed[nearest].astype(np.int32), squares))
        return pd.DataFrame(rows, columns=["code", "error"])

    coded = blocks.select("position", "keys", codes("position", "points", "low", "high").alias("c"))
    each = F.explode(F.arrays_zip("keys", F.col("c.code").alias("code"), F.col("c.error").alias("error")))
    return coded.select("position", each.alias("e")).select(
        F.col("e.keys").alias("key"), "position", F.col("e.code"), F.col("e.error")
    )


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )
    return vectors.where(F.col(vector).isNotNull() & finite)


def with_codes(
    vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", keep: tuple[str, ...] = ("label",)
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (by part, entry and component).

    Returns ``id``, the columns named in ``keep``, ``codes`` (one entry number per part) and
    ``error`` (squared distance to the coded vector, in whole numbers). The codebooks start as the
    vectors with the smallest ids.

    Vectors that are NULL or hold NULL or infinite numbers have no row. Shorter vectors, empty ones
    included, count as if zeros followed, and so do all if their length is no multiple of the parts.
    Repeated rows stay repeated. A component beyond ``LARGEST`` raises an error. Without any usable
    vector the result is empty. Columns of ``keep`` must be comparable; others are not read.
    """
    usable = _usable(vectors, vector)
    length, largest = usable.agg(
        F.max(F.size(vector)), F.max(F.array_max(F.transform(vector, F.abs)))
    ).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} are not supported")
    width = max(1, -(-(length or 0) // PARTS))
    first = usable.orderBy(F.asc_nulls_last(id), vector).select(vector).limit(ENTRIES).collect()
    books = np.zeros((max(1, len(first)), width * PARTS), np.int64)
    for entry, (values,) in zip(books, first, strict=False):
        entry[: len(values)] = np.floor(np.array(values, np.float64) * SCALE)
    books = books.reshape(len(books), PARTS, width).transpose(1, 0, 2)
    # Twice the extent of the first vectors: beyond it, order along the curve is only coarser.
    low, high = books.min(axis=1), books.max(axis=1)
    margin = (high - low) // 2 + 1
    # A digest of the vector tells rows apart whose ids are equal.
    key = F.struct(F.col(id), *keep, F.hash(vector).alias("__digest"))
    keyed = usable.select(key.alias("key"), F.col(vector).alias("vector"))
    blocks = _blocks(keyed, width, np.stack([low - margin, high + margin]))
    for _ in range(ROUNDS):
        books = _moved(blocks, books)
    parts = _assigned(blocks, books).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("position", "code", "error"))).alias("parts"),
        (F.count("*") / PARTS).cast("int").alias("copies"),
    )
    coded = parts.select(
        *(F.col(f"key.{name}") for name in (id, *keep)),
        F.col("parts.code").alias("codes"),
        F.aggregate("parts.error", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("__copy"),
    )
    return coded.drop("__copy"), books
