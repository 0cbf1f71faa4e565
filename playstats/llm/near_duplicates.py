"""Groups of near-duplicate documents: banded signatures, exact checks, connected components.

Equal texts are one text from the start. Texts that agree in a band of their signatures share a
bucket. In a few turns every text is compared with the closest of some members chosen at random,
one per bucket, which connects large groups of copies with one comparison per text and turn. Buckets
whose texts are then not all linked are cut into blocks of limited size, and two blocks at a time
are searched for the missing links: first by bits of the signatures, then by shingles. Blocks of
texts that are linked already never meet, and a search returns no more links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.llm.dart_minhash import CHUNK, SHINGLE, shingle_codes, signatures
from playstats.llm.staging import WORD, stored

#: Per cent of common shingles from which two texts are near duplicates.
SIMILARITY = 80
#: Bands of the signature and coordinates in each: a pair at the least similarity shares no band
#: once in 9,000 cases, a more similar one almost never.
BANDS, ROWS = 23, 5
#: Signature bits in which two texts may differ to be compared exactly. At the least similarity they
#: differ in 23 on average, with a standard deviation of 5.5.
BITS_APART = 50
#: Turns in which every text is compared with one other.
TURNS = 2
#: Texts, and shingles of all texts, from which a bucket is cut into blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 1_000_000


def _word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    words: list[bytes] = []
    lengths = []
    for text in texts:
        found = (text or b"").split()
        if 0 < len(found) < SHINGLE:
            found += [b""] * (SHINGLE - len(found))
        words += found
        lengths.append(len(found))
    hashes = pd.util.hash_array(np.array(words, dtype=object)) if words else np.zeros(0, np.uint64)
    return hashes, np.array(lengths, np.int64)


def _chunks(texts: pd.Series):
    for i in range(0, len(texts), CHUNK):
        hashes, lengths = _word_hashes(list(texts[i : i + CHUNK]))
        yield len(lengths), *shingle_codes(hashes, lengths)


def _bits(drawn: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate, as four whole numbers per text."""
    pairs = np.concatenate([drawn & np.uint64(1), drawn >> np.uint64(1) & np.uint64(1)], axis=1)
    padded = np.zeros((len(drawn), 256), np.uint8)
    padded[:, : pairs.shape[1]] = pairs
    return np.packbits(padded, axis=1).view(np.int64)


_LONGS = T.ArrayType(T.LongType())


@F.pandas_udf(T.StructType().add("size", T.IntegerType()).add("bands", _LONGS).add("bits", _LONGS))
def _sketch(texts: pd.Series) -> pd.DataFrame:
    sizes, bands, bits = [], [], []
    for n, codes, owner in _chunks(texts):
        drawn = signatures(codes, np.ones(len(codes)), owner, n, BANDS * ROWS)
        mixer = np.arange(1, 2 * BANDS * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        keys = (drawn * mixer).reshape(n, BANDS, ROWS).sum(axis=2).view(np.int64)
        size = np.bincount(owner, minlength=n)
        sizes.extend(size)
        bands.extend(key if s else key[:0] for key, s in zip(keys, size, strict=True))
        bits.extend(_bits(drawn))
    return pd.DataFrame({"size": sizes, "bands": bands, "bits": bits})


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingles(texts: pd.Series) -> pd.Series:
    """Half of each shingle's hash: enough to count common shingles of two texts."""
    rows = []
    for n, codes, owner in _chunks(texts):
        halves = codes.astype(np.uint32).view(np.int32)
        rows += np.split(halves, np.cumsum(np.bincount(owner, minlength=n))[:-1])
    return pd.Series(rows)


def _text_key(text: Column) -> Column:
    """A digest of the text; the same for all texts without words."""
    worded = F.when(text.rlike(WORD), text).otherwise("")
    return F.unhex(F.md5(worded.cast("binary")))


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, key, size, bands, bits`` of every document; equal texts have equal keys."""
    sketch = docs.select(
        "doc_id", _text_key(F.col("text")).alias("key"), _sketch(F.col("text").cast("binary")).alias("s")
    )
    return stored(sketch.select("doc_id", "key", "s.*"))


def _two_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows, stored, under their names and under ``other_`` names, to be joined.

    Both sides rename every column, so their plans are alike and Spark shuffles the rows once.
    """
    names = rows.columns
    both = stored(rows.toDF(*(f"stored_{name}" for name in names)))
    return both.toDF(*names), both.toDF(*(f"other_{name}" for name in names))


def _shingle_table(docs: DataFrame, texts: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of ``key, shingles`` for the given keys, each from one document with that text."""
    wanted = texts.join(keys.distinct(), "key", "left_semi").select("key", "id")
    one_each = (
        docs.select(_id().alias("id"), _text_key(F.col("text")).alias("key"), "text")
        .join(wanted, ["id", "key"], "left_semi")
        .dropDuplicates(["id", "key"])
    )
    return _two_sides(one_each.select("key", _shingles(F.col("text").cast("binary")).alias("shingles")))


def _similar(first: str, second: str) -> Column:
    """Do two columns of shingles share enough of them? In whole numbers, so ties are exact."""
    common = F.size(F.array_intersect(first, second))
    return common * (100 + SIMILARITY) >= SIMILARITY * (F.size(first) + F.size(second))


def _similar_parts(pairs: DataFrame, shingles: DataFrame, others: DataFrame) -> DataFrame:
    """The parts, as links ``a, b``, of those pairs ``key, other_key`` that are near duplicates."""
    met = pairs.join(shingles, "key").join(others, "other_key")
    similar = met.where(_similar("shingles", "other_shingles"))
    return stored(similar.select(F.col("part").alias("a"), F.col("other_part").alias("b")).distinct())


def _id() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit(-1)).cast("long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a, b``: ``key, component`` for every linked key.

    In each round every key takes over the name of its smallest neighbour, and links between
    equal names vanish. Keys are hashes, so the names left shrink by a constant factor a round.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    names = stored(
        links.select(F.explode(F.array("a", "b")).alias("key"))
        .distinct()
        .withColumn("component", F.col("key"))
    )
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        taken = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")))
        names = stored(
            names.join(taken.withColumnRenamed("a", "component"), "component", "left").select(
                "key", F.coalesce("name", "component").alias("component")
            )
        )
        renamed = (
            links.join(taken, "a")
            .select(F.col("name").alias("a"), "b")
            .join(taken.select(F.col("a").alias("b"), F.col("name").alias("other")), "b")
            .select("a", F.col("other").alias("b"))
        )
        links = stored(renamed.where("a != b").distinct())
    return names


def _may_be_similar() -> Column:
    """Do the sizes and signature bits of a text and an ``other_`` one allow enough similarity?"""
    sizes = 100 * F.least("size", "other_size") >= SIMILARITY * F.greatest("size", "other_size")
    return sizes & (_bits_apart() <= BITS_APART)


def _bits_apart() -> Column:
    apart = [F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(4)]
    return reduce(Column.__add__, apart)


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """``key, band, bucket, size, bits`` of every text and band that another text agrees with."""
    rows = texts.select("key", F.posexplode("bands").alias("band", "bucket"))
    shared = stored(rows.groupBy("bucket").count().where("count > 1").select("bucket"))
    return stored(rows.join(shared, "bucket").join(texts.select("key", "size", "bits"), "key"))


def _closest_of_some(rows: DataFrame, turn: int) -> DataFrame:
    """Every text with the closest of the members that a hash puts first in its buckets."""
    order = F.xxhash64(F.lit(turn), "bucket", "key").alias("order")
    first = F.min(F.struct(order, "key", "size", "bits", "part")).alias("first")
    leaders = rows.groupBy("bucket").agg(first).select(
        "bucket",
        *(F.col(f"first.{n}").alias(f"other_{n}") for n in ("key", "size", "bits", "part")),
    )
    closest = F.min(F.struct(_bits_apart().alias("apart"), "other_key", "other_part", "part"))
    return stored(
        rows.join(stored(leaders), "bucket")
        .where((F.col("part") != F.col("other_part")) & _may_be_similar())
        .groupBy("key")
        .agg(closest.alias("c"))
        .select("key", "c.other_key", "c.part", "c.other_part")
    )


def _links_apart(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """The parts, as links ``a, b``, that connect all near duplicates which share a bucket."""
    met = _in_blocks(rows).join(shingles, "key").select("search", "part", "size", "bits", "shingles")
    searched = met.repartition("search").sortWithinPartitions("search")
    return stored(searched.mapInArrow(_search, "a binary, b binary").distinct())


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The rows of buckets that hold several parts, once for every ``search`` they take part in.

    The largest part of a bucket and all its other rows are cut into blocks separately. A search
    takes two blocks, at least one of them from the other rows. Small buckets are searched at once.
    """
    by_part = rows.groupBy("band", "bucket", "part").agg(
        F.count("*").alias("n"), F.sum("size").alias("shingles")
    )
    main = F.max(F.struct("n", "shingles", "part"))
    buckets = by_part.groupBy("band", "bucket").agg(
        F.sum("n").alias("n"), F.sum("shingles").alias("shingles"), main.alias("main")
    )

    def blocks(n: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int")

    rest = blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles"))
    cut = buckets.where("n > main.n").select(
        "band",
        "bucket",
        (blocks(F.col("n"), F.col("shingles")) == 1).alias("small"),
        F.col("main.part").alias("main_part"),
        blocks(F.col("main.n"), F.col("main.shingles")).alias("of_main"),
        rest.alias("of_rest"),
    )
    place = F.xxhash64("key")
    block = F.when(F.col("part") == F.col("main_part"), F.pmod(place, "of_main")).otherwise(
        F.col("of_main") + F.pmod(place, "of_rest")
    )
    every = F.sequence(F.lit(0), F.col("of_main") + F.col("of_rest") - 1)
    met = F.filter(every, lambda other: (other != block) & (F.greatest(other, block) >= F.col("of_main")))
    pairs = F.transform(
        met, lambda other: F.xxhash64("band", "bucket", F.least(other, block), F.greatest(other, block))
    )
    searches = F.when(F.col("small"), F.array(F.xxhash64("band", "bucket"))).otherwise(pairs)
    return rows.join(stored(cut), ["band", "bucket"]).select(
        "key", "part", "size", "bits", F.explode(searches).alias("search")
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the parts of near duplicates, from rows that are sorted by ``search``."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        searches = batch.column("search").to_numpy()
        before = open_rows[-1].column("search")[-1].as_py() if open_rows else searches[0]
        starts = np.flatnonzero(np.diff(searches, prepend=before))
        if len(starts):
            yield _links_of([*open_rows, batch.slice(0, starts[-1])])
            open_rows = []
            batch = batch.slice(starts[-1])
        open_rows.append(batch)
    if open_rows:
        yield _links_of(open_rows)


def _links_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The links that whole searches find."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    columns = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    searches, sizes = columns["search"].to_numpy(), columns["size"].to_numpy()
    bits = columns["bits"].flatten().to_numpy().view(np.uint64).reshape(-1, 4)
    shingles = columns["shingles"].flatten().to_numpy()
    ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    part = columns["part"].dictionary_encode().indices.to_numpy()
    cuts = np.r_[0, np.flatnonzero(np.diff(searches)) + 1, len(searches)]
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        if j - i > 1:
            a, b = links_between(part[i:j], sizes[i:j], bits[i:j], shingles[ends[i] : ends[j]])
            links.append((a + i, b + i))
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    return pa.RecordBatch.from_arrays([columns["part"].take(pa.array(x)) for x in (a, b)], ["a", "b"])


def links_between(
    part: np.ndarray, sizes: np.ndarray, bits: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near duplicates, as two arrays of positions, that connect all parts which have any.

    ``shingles`` holds those of all texts in a row, ``sizes`` of each. A pair that other links
    connect already is left out, so there are fewer links than texts.
    """
    part = part.copy()
    starts = np.cumsum(sizes) - sizes
    codes = None
    links = []
    for i in range(len(part) - 1):
        later = slice(i + 1, None)
        apart = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1)
        least, most = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        near = (part[later] != part[i]) & (apart <= BITS_APART) & (100 * least >= SIMILARITY * most)
        if not near.any():
            continue
        if codes is None:
            values, codes = np.unique(shingles, return_inverse=True)
        own = np.zeros(len(values), np.int32)
        own[codes[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(own[codes[starts[i + 1] :]], starts[later] - starts[i + 1])
        near &= common * (100 + SIMILARITY) >= SIMILARITY * (sizes[later] + sizes[i])
        for j in np.flatnonzero(near) + i + 1:
            if part[j] != part[i]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return a, b


def _parts(buckets: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, part`` of every text in a bucket: linked texts have the same part."""
    parts = stored(buckets.select("key").distinct().withColumn("part", F.col("key")))
    shingles, others = _shingle_table(docs, texts, parts.select("key"))
    for turn in range(TURNS + 1):
        rows = buckets.join(parts, "key")
        if turn < TURNS:
            links = _similar_parts(_closest_of_some(rows, turn), shingles, others)
        else:
            links = _links_apart(rows, shingles)
        if not links.isEmpty():
            names = components(links).withColumnRenamed("key", "part")
            part = F.coalesce("component", "part").alias("part")
            parts = stored(parts.join(names, "part", "left").select("key", part))
    return parts


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size`` and the text's ``key``.

    ``class_id`` is the smallest id in the document's class. Two texts belong together if they
    are equal, or share 0.8 or more of their distinct five-word shingles (a shorter text is one
    shingle), directly or through others. Texts without words, NULL among them, count as equal.
    Documents with a NULL id are classed too; a class without any id has a NULL ``class_id``.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    sketches = _sketches(docs)
    texts = stored(
        sketches.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        )
    ).withColumn("id", _id())
    parts = _parts(_shared_buckets(texts), docs, texts)
    classed = texts.select("key", "doc_id", "copies").join(parts, "key", "left").withColumn(
        "component", F.coalesce("part", "key")
    )
    classes = stored(
        classed.groupBy("component").agg(
            F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
    )
    by_text = stored(classed.join(classes, "component").select("key", "class_id", "class_size"))
    return sketches.select("doc_id", "key").join(by_text, "key").select(
        "doc_id", "class_id", "class_size", "key"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest id. All columns pass through."""
    classed = near_duplicates(docs)
    kept = classed.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        _id().alias("__id"), F.col("key").alias("__key")
    )
    named = docs.withColumns({"__id": _id(), "__key": _text_key(F.col("text"))})
    return (
        named.join(kept, ["__id", "__key"], "left_semi")
        .dropDuplicates(["__id", "__key"])
        .drop("__id", "__key")
    )
