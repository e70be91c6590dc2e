"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020), and the probability Jaccard similarity they estimate.

The probability Jaccard similarity of two weight vectors x and y is the sum, over their shared shingles i, of
1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). If no shingle repeats, it equals the standard Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# Bytes of text to shingle per batch.
MAX_BATCH_BYTES = 1 << 20


class ShingleBag(NamedTuple):
    """The hashes of a text's distinct shingles in ascending order, and their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> list[ShingleBag]:
    """Build each text's bag of case-insensitive shingles of `shingle_words` words.

    A shorter text, including an empty one, yields a single shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]

    word_counts = pc.list_value_length(words).to_numpy()
    padded = np.insert(
        word_hashes,
        np.repeat(np.cumsum(word_counts), np.maximum(shingle_words - word_counts, 0)),
        0,
    )
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + padded[i : i + len(shingles)]
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words)).tolist()
    shingles_per_text = (
        shingles[start : end - shingle_words + 1]
        for start, end in zip(offsets, offsets[1:])
    )
    return [
        ShingleBag(*np.unique(text_shingles, return_counts=True))
        for text_shingles in shingles_per_text
    ]


def compute_signatures(bags: list[ShingleBag], num_registers: int) -> np.ndarray:
    """Compute one signature row per bag. Two rows match in a register with probability equal to the bags' similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the shingle with the earliest arrival. A shingle stops once its arrival time passes
    the maximum over its text's registers, so most shingles of a long text need only one arrival. Arrivals are
    generated in vectorized batches across all active shingles.
    """
    bag_indices = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingles, weights = map(np.concatenate, zip(*bags))
    min_times = np.full(len(bags) * num_registers, np.inf)
    signatures = np.zeros(len(bags) * num_registers, np.uint64)
    last_times = np.zeros(len(bag_indices))
    num_arrivals = 0
    while len(bag_indices):
        arrival_indices = np.arange(
            num_arrivals, num_arrivals + max(num_arrivals // 2, 1), dtype=np.uint64
        )
        random_bits = mix64(
            shingles + (arrival_indices[:, None] + 1) * GOLDEN_GAMMA
        ).view(np.int64)
        wait_times = -np.log(((random_bits & 0xFF_FFFF_FFFF) + 0.5) / 2**40) / weights
        times = last_times + (
            np.cumsum(wait_times, axis=0) if len(arrival_indices) > 1 else wait_times
        )
        register_indices = bag_indices * num_registers + (
            (random_bits >> 40 & 0xFF_FFFF) * num_registers >> 24
        )
        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[register_indices] == times)
        signatures[register_indices.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[bag_indices]
        )
        bag_indices = bag_indices[active]
        shingles = shingles[active]
        weights = weights[active]
        last_times = times[-1][active]
        num_arrivals += len(arrival_indices)
    return signatures.reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each signature. Keys of different bands are independent."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def compute_similarities(bag: ShingleBag, others: list[ShingleBag]) -> np.ndarray:
    """Compute the exact probability Jaccard similarity between `bag` and each of `others`.

    With shared shingles sorted by x / y, the maximum in the formula is the y term before i and the x term from i
    onward, so the inner sum can be computed from prefix sums.
    """
    lengths = [len(other.shingles) for other in others]
    shingles, weights = map(np.concatenate, zip(*others))
    total_weights = np.add.reduceat(weights, lengths_to_offsets(lengths)[:-1])
    positions = np.minimum(
        np.searchsorted(bag.shingles, shingles), len(bag.shingles) - 1
    )
    shared = np.flatnonzero(bag.shingles[positions] == shingles)
    bag_indices = np.repeat(np.arange(len(others)), lengths)[shared]
    x = bag.weights[positions[shared]]
    y = weights[shared]

    order = np.lexsort((x / y, bag_indices))
    x, y = x[order], y[order]
    x_cumsum = lengths_to_offsets(x)
    y_cumsum = lengths_to_offsets(y)
    offsets = np.searchsorted(bag_indices, np.arange(len(others) + 1))
    x_prefix_sums = x_cumsum[:-1] - x_cumsum[offsets[:-1]][bag_indices]
    y_suffix_sums = y_cumsum[offsets[1:]][bag_indices] - y_cumsum[:-1]
    inner_sums = (bag.weights.sum() - x_prefix_sums) / x + (
        total_weights[bag_indices] - y_suffix_sums
    ) / y
    return np.bincount(bag_indices, 1 / inner_sums, len(others))
