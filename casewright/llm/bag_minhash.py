"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle that occurs w times covers weight levels 1 to w. Each (shingle, level) pair seeds a
unit-rate Poisson process whose points are assigned to random signature slots. Each slot keeps the
earliest point across the bag, so the probability that two bags match in a slot is exactly their
weighted Jaccard similarity.

A shingle's processes form a hierarchy: a range of levels is a single process with the summed rate,
and is split in half only if its first point is early enough to affect the signature.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.texts import hash_strings, mix64, split_words

PARITY_BITS = 2048

_EMPTY_SLOT = np.iinfo(np.uint64).max
# Small enough that counts remain exact in float32.
_INCIDENCE_CELLS = 1 << 22


class Bags(NamedTuple):
    """Shingle counts: hash ``keys[i]`` occurs ``weights[i]`` times in text ``owners[i]``."""

    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Bags":
        mask = text_mask[self.owners]
        return Bags(self.owners[mask], self.keys[mask], self.weights[mask], self.sizes)

    def occurrences(self) -> np.ndarray:
        """Return a hash per shingle occurrence, ordered by text, so bags can be treated as sets."""
        occurrence_idx = _concat_ranges(self.weights).astype(np.uint64)
        return mix64(np.repeat(self.keys, self.weights) + occurrence_idx)


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build bags of lowercase ``width``-word shingles. A shorter or empty text is one shingle."""
    unique_words, word_ids, text_ids, lengths = split_words(texts)
    # Zero-pad each text so that windows do not cross into the next one.
    padded = np.zeros(len(word_ids) + width * len(texts), np.uint64)
    padded[np.arange(len(word_ids)) + width * text_ids] = hash_strings(
        pc.utf8_lower(unique_words)
    )[word_ids]
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        windows = mix64(windows + padded[offset : offset + len(windows)])
    sizes = np.maximum(lengths - width + 1, 1)
    starts = np.cumsum(lengths + width) - lengths - width
    keys = np.concatenate(
        [np.sort(windows[start : start + n]) for start, n in zip(starts, sizes)]
    )
    text_ids = np.repeat(np.arange(len(texts)), sizes)
    run_starts = np.flatnonzero(
        np.r_[True, (keys[1:] != keys[:-1]) | (text_ids[1:] != text_ids[:-1])]
    )
    return Bags(
        text_ids[run_starts],
        keys[run_starts],
        np.diff(run_starts, append=len(keys)),
        sizes,
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Return each bag pair's weighted Jaccard similarity: sum(min counts) / sum(max counts)."""
    sets = [
        np.split(bags.occurrences(), np.cumsum(bags.sizes)[:-1])
        for bags in (left, right)
    ]
    overlap = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*sets)]
    )
    return overlap / (left.sizes + right.sizes - overlap)


def jaccard_matrix(bags: Bags, row_ids: np.ndarray, col_ids: np.ndarray) -> np.ndarray:
    """Return the exact weighted Jaccard similarity matrix of bags ``row_ids`` by ``col_ids``.

    Intersections are counted by multiplying blocks of the bag-by-occurrence incidence matrix.
    Occurrences found in only one bag are omitted from that matrix.
    """
    sizes, keys = bags.sizes, bags.occurrences()
    bag_ids = np.repeat(np.arange(len(sizes)), sizes)[keys.argsort()]
    doc_freqs = np.unique(keys, return_counts=True)[1]
    bag_ids = bag_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((len(row_ids), len(col_ids)))
    width = max(1, _INCIDENCE_CELLS // len(sizes))
    for start in range(0, len(doc_freqs), width):
        entries = slice(*columns.searchsorted([start, start + width]))
        block = np.zeros((len(sizes), min(width, len(doc_freqs) - start)), np.float32)
        block[bag_ids[entries], columns[entries] - start] = 1
        overlap += block[row_ids] @ block[col_ids].T
    overlap = np.where(row_ids[:, None] == col_ids, sizes[col_ids], overlap)
    return overlap / (sizes[row_ids, None] + sizes[col_ids] - overlap)


def compute_parity_bitmaps(bags: Bags) -> np.ndarray:
    """Return a byte-packed bitmap per bag, in which each shingle occurrence flips one bit.

    The Hamming distance of two bitmaps is at most the size of the bags' symmetric difference.
    """
    bits = (bags.occurrences() % PARITY_BITS).astype(np.int64)
    bits += np.repeat(np.arange(len(bags.sizes)) * PARITY_BITS, bags.sizes)
    bitmaps = np.zeros(len(bags.sizes) * PARITY_BITS // 8, np.uint8)
    np.bitwise_xor.at(bitmaps, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    return bitmaps.reshape(len(bags.sizes), -1)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return each bag's signature: a 16-bit tag of the earliest point in each slot.

    Points are generated up to a time horizon by which a bag of that size has most likely filled
    every slot. Bags with empty slots are retried with a longer horizon, so the result does not
    depend on the initial one.
    """
    earliest = np.full((len(bags.sizes), n_slots), _EMPTY_SLOT)
    horizons = n_slots * (math.log(n_slots) + 2) / bags.sizes
    while len(bags.keys):
        for bag_ids, times, hashes in _generate_points(
            *_find_active_levels(bags, horizons), horizons
        ):
            # Positive floats sort like their bit patterns, so time and tag pack into one sort key.
            packed = times.view(np.uint64) >> 16 << 16 | hashes & 0xFFFF
            slot = ((hashes >> 32) * np.uint64(n_slots) >> 32).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), bag_ids * n_slots + slot, packed)
        bags = bags.of_texts((earliest == _EMPTY_SLOT).any(axis=1))
        horizons = horizons * 1.5
    return earliest.astype("<u2")


def _find_active_levels(
    bags: Bags, horizons: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag id, seed and first arrival time of each covered level within the horizon.

    The roots of the hierarchy are the ranges (0, 1], (1, 2], (2, 4] and so on, so the common case
    of a shingle that occurs once needs no splitting.
    """
    n_roots = 1 + np.frexp(bags.weights - 1)[1]
    shingles = np.repeat(np.arange(len(bags.keys)), n_roots)
    high = 1 << _concat_ranges(n_roots)
    low = high >> 1
    seeds = mix64(bags.keys[shingles] + high.astype(np.uint64))
    times = _sample_exponential(seeds) / (high - low)
    active_levels = []
    while len(shingles):
        bag_ids = bags.owners[shingles]
        is_active = (low < bags.weights[shingles]) & (times <= horizons[bag_ids])
        is_leaf = is_active & (high - low == 1)
        active_levels.append((bag_ids[is_leaf], seeds[is_leaf], times[is_leaf]))
        needs_split = is_active & ~is_leaf
        shingles, low, high, seeds, times = (
            a[needs_split] for a in (shingles, low, high, seeds, times)
        )
        # Assign the point to a random half. The other has no point yet, so it draws a new wait time.
        middle = (low + high) // 2
        in_lower_half = seeds & 1 == 0
        shingles, low, high = (
            np.tile(shingles, 2),
            np.r_[low, middle],
            np.r_[middle, high],
        )
        seeds = mix64(np.r_[seeds - np.uint64(1), seeds - np.uint64(2)])
        wait_times = np.where(
            np.r_[in_lower_half, ~in_lower_half],
            0,
            _sample_exponential(seeds) / (high - low),
        )
        times = np.tile(times, 2) + wait_times
    return tuple(np.concatenate(column) for column in zip(*active_levels))


def _generate_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Simulate each level's process up to the horizon, yielding bag ids, times and point hashes."""
    step_offset = 0
    while len(bag_ids):
        steps = np.arange(
            step_offset, step_offset + 1 + step_offset // 8, dtype=np.uint64
        )
        hashes = mix64(seeds + steps[:, None])
        arrivals = np.cumsum(
            np.vstack([times, _sample_exponential(mix64(hashes))]), axis=0
        )
        within_horizon = arrivals <= horizons[bag_ids]
        emit_mask = within_horizon[:-1]
        is_active = within_horizon[-1]
        yield np.broadcast_to(bag_ids, emit_mask.shape)[emit_mask], arrivals[:-1][
            emit_mask
        ], hashes[emit_mask]
        bag_ids = bag_ids[is_active]
        seeds = seeds[is_active]
        times = arrivals[-1][is_active]
        step_offset += len(steps)


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    return -np.log(((seeds >> 12).astype(np.int64) + 0.5) * 2.0**-52)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
