"""HyperMinHash (Yu and Weber, 2020): MinHash with the minima stored in a compact floating-point encoding.

The leading bits of a hash select its bucket. For the minimum hash in each bucket, a 16-bit register stores the number
of leading zeros plus one, and the ten bits after the first set bit. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from cardsieve.llm.words import splitmix64

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_FRACTION_BITS = 52
N_BUCKETS = 1 << _BUCKET_BITS

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-4

# Pairs estimated up to this many standard errors below the threshold are still verified.
_MARGIN_STD_ERRORS = 5


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = rows * N_BUCKETS + (
        hashes >> np.uint64(64 - _BUCKET_BITS)
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(register_indices, prepend=-1))
    remaining_bits = (
        hashes[bucket_starts]
        << np.uint64(_BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    fraction, bit_length = np.frexp(remaining_bits.clip(1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(hash_sets) * N_BUCKETS, "<u2")
    registers[register_indices[bucket_starts]] = (
        _FRACTION_BITS - bit_length + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def deserialize_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, N_BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the widest LSH band that still finds pairs at ``threshold``, which minimises false positives."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (N_BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one signed 64-bit key per band of ``band_width`` registers for each sketch. Sets must be non-empty."""
    n_bands = N_BUCKETS // band_width
    bands = _densify(registers)[:, : n_bands * band_width].reshape(
        len(registers), n_bands, band_width
    )
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for position in range(band_width):
        keys = splitmix64(keys ^ bands[:, :, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill each empty bucket from a non-empty one.

    Each empty bucket copies the first non-empty bucket in its own pseudo-random probe order. Without densification
    (Shrivastava, 2017), short documents would collide on bands just because the same buckets are empty.
    """
    tagged = registers.astype(np.uint32) | np.arange(N_BUCKETS, dtype=np.uint32) << 16
    probe_order = (
        splitmix64(np.arange(N_BUCKETS**2, dtype=np.uint64))
        .reshape(N_BUCKETS, N_BUCKETS)
        .argsort(axis=0)
    )
    rows, buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        found = registers[rows, probes[buckets]] > 0
        tagged[rows[found], buckets[found]] = tagged[
            rows[found], probes[buckets[found]]
        ]
        rows, buckets = rows[~found], buckets[~found]
    return tagged


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given non-zero sizes.

    A bucket's minimum is approximately exponentially distributed. The mantissa divides each power-of-two interval
    into equal bins, and two minima collide if they fall in the same bin.
    """
    rate = size / N_BUCKETS
    other_rates = other_sizes / N_BUCKETS
    interval_starts = 0.5 ** np.arange(1, 33)
    survival_probs = np.exp(-np.outer(rate + other_rates, interval_starts))
    same_bin_factor = (
        (survival_probs - survival_probs**2) @ interval_starts / (1 << _MANTISSA_BITS)
    )
    return N_BUCKETS * same_bin_factor * rate * other_rates / (rate + other_rates)


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty set with each of ``others``, corrected for random collisions."""
    n_matches = np.count_nonzero((others == registers) & (registers > 0), axis=1)
    n_non_empty = np.count_nonzero(others | registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_non_empty


def min_jaccard_estimate(threshold: float) -> float:
    """Return the cutoff estimate below which a pair is assumed not to reach ``threshold``."""
    return (
        threshold
        - _MARGIN_STD_ERRORS * math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
        - 1 / N_BUCKETS
    )
