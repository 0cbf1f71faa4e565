import numpy as np
import pytest

from playstats.llm import vector_codes
from playstats.llm.vector_codes import hilbert_order, shortlist, with_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def brute_force(rows):
    """Codes, errors and codebooks of ``(id, vector)`` rows, sorted by id."""
    parts = np.floor(np.array([v for _, v in rows]) * 4096).astype(np.int64)
    parts = parts.reshape(len(rows), 8, -1).transpose(1, 0, 2)
    books = parts[:, :16].copy()

    def nearest():
        squares = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2)

    for _ in range(6):
        codes, _ = nearest()
        for position, entry in np.ndindex(books.shape[:2]):
            found = parts[position, codes[position] == entry]
            if len(found):
                books[position, entry] = found.sum(axis=0) // len(found)
    codes, squares = nearest()
    return codes.T.tolist(), squares.sum(axis=0).tolist(), books


def test_codes_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + random.normal(size=16) * 0.1).tolist()) for i in range(700)]
    rows += [(700 + i, rows[3][1]) for i in range(400)]  # a vector with many copies
    coded, books = with_codes(spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA))
    codes, errors, expected = brute_force(rows)
    found = sorted(coded.collect())
    assert [r.codes for r in found] == codes
    assert [r.error for r in found] == errors
    assert np.array_equal(books, expected)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None, 1, "a"),
        (2, [1.0, None], 1, "a"),
        (3, [nan, 1.0], None, "a"),
        (4, [inf, -inf], 1, "a"),
        (5, [], 1, "a"),
        (6, [0.5] * 9, None, "a"),
        (7, [0.5] * 9, 2, "a"),
        (7, [0.5] * 9, 2, "a"),
        (None, [0.5] * 9 + [-1.0], 2, "a"),
    ]
    coded, books = with_codes(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 5, 2)
    assert sorted((r.vec_id or 0, r.label, r.error) for r in coded.collect() if r.label is not None) == [
        (0, 2, 0), (5, 1, 0), (7, 2, 0), (7, 2, 0)
    ]
    assert coded.count() == 5


def test_without_vectors(spark):
    coded, _ = with_codes(spark.createDataFrame([(1, None, 1, "a")], SCHEMA))
    assert coded.count() == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="beyond"):
        with_codes(spark.createDataFrame([(1, [-1e9], 1, "a")], SCHEMA))


@pytest.mark.parametrize("axes, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), axis=-1).reshape(-1, axes)
    order = hilbert_order(cells, bits)
    assert sorted(order) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_short_lists_hold_every_nearest_entry():
    random = np.random.default_rng(3)
    listed = 0
    for _ in range(300):
        entries = random.integers(-20, 20, (16, 3))
        points = random.integers(-20, 20, 3) + random.integers(0, 6, (40, 3))
        found = shortlist(entries, points.min(axis=0), points.max(axis=0))
        nearest, _ = vector_codes._nearest(points, entries)
        assert set(nearest) <= set(found)
        listed += len(found)
    assert listed < 300 * 8
