"""Signatures of weighted sets by throwing darts.

Every element owns a region: its weight wide and endlessly high. Darts fall on it at hashed
places, evenly, so two sets that share an element share the darts on the common part of its
region. Each dart names one coordinate of the signature, and the lowest dart on a set's regions
that names a coordinate fills it. Two sets then agree in a coordinate with a probability equal to
their weighted Jaccard similarity, and a set needs about k log k darts, however large it is.
"""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
SHINGLE = 5
#: Texts handled at once; their number fits above the bits of a shingle's hash.
CHUNK = 512
_HASH_BITS = np.uint64(55)
_HASH = np.uint64(2**55 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fraction(x: np.ndarray) -> np.ndarray:
    """A number above 0, up to 1, from each hash."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def signatures(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int
) -> np.ndarray:
    """A ``sets`` by ``k`` array of signatures.

    ``elements`` are hashes, each once per set, with positive ``weights``; ``owner`` tells the set
    of each. Sets without elements get zeros.
    """
    units = np.ceil(weights).astype(np.int64)
    unit = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    region = _mixed(np.repeat(elements, units) + _STEP * unit.astype(np.uint64))
    width = np.minimum(np.repeat(weights, units) - unit, 1.0)
    of = np.repeat(owner, units)
    total = np.bincount(owner, weights, sets)
    height = k * (np.log(k) + 2) / np.maximum(total, 1e-300)
    result = np.zeros(sets * k, np.uint64)
    while len(region):
        slots, ranks, darts = _thrown(region, width, of, height, k)
        lowest = np.full(sets * k, np.inf)
        np.minimum.at(lowest, slots, ranks)
        first = ranks == lowest[slots]
        result[slots[first]] = darts[first]
        # Sets with an empty coordinate are thrown at again, twice as high.
        short = np.isinf(lowest.reshape(sets, k)).any(axis=1)[of]
        region, width, of = region[short], width[short], of[short]
        height = height * 2
    return result.reshape(sets, k)


def _thrown(region, width, of, height, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts up to each set's height: their slot (set and coordinate), rank and identity."""
    slots, ranks, darts = [], [], []
    rank = np.zeros(len(region))
    turn = region
    while len(turn):
        turn = turn + _STEP
        dart = _mixed(turn)
        rank = rank - np.log(_fraction(dart))
        below = rank <= height[of]
        turn, rank, of, width, dart = turn[below], rank[below], of[below], width[below], dart[below]
        place = _mixed(dart)
        on = _fraction(place) <= width
        slots.append(of[on] * k + (_mixed(place[on]) % np.uint64(k)).astype(np.int64))
        ranks.append(rank[on])
        darts.append(dart[on])
    return np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)


def shingle_codes(word_hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to ``CHUNK`` texts, text by text: hashes and the text of each.

    ``word_hashes`` holds the words of all texts in a row, ``lengths`` the words of each text:
    none, or at least ``SHINGLE``.
    """
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(np.arange(len(owner)) + SHINGLE <= ends[owner])
    code = np.zeros(len(starts), np.uint64)
    for i in range(SHINGLE):
        code = (code + word_hashes[starts + i]) * _STEP
    text = owner[starts].astype(np.uint64) << _HASH_BITS
    code = np.unique(text | (_mixed(code) & _HASH))
    return code & _HASH, (code >> _HASH_BITS).astype(np.int64)
