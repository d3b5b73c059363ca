"""b-bit MinHash signatures of word shingles (Li and König, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, shiftrightunsigned

from shelfmark.functions.matrices import to_vectors
from shelfmark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    split_words,
)

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, buckets array<long>"
)

# Number of shingles permuted per batch, sized to fit in the CPU cache.
BLOCK_SHINGLES = 1 << 15

# Number of shared shingles processed per matrix multiplication.
BLOCK_COLUMNS = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature computation for near-duplicate detection.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct n-grams
    of ``shingle_words`` words; a shorter text yields one shingle of all its words. Two sets are similar if their
    Jaccard similarity is at least ``threshold``.

    Only the low ``bits`` of each of the ``n_hashes`` MinHash values are kept. The LSH bands and the estimate cutoff
    are chosen so that each has a false negative rate below ``max_miss`` for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    max_miss: float = 5e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        if (
            self.bits not in (1, 2, 4, 8)
            or self.n_hashes < 1
            or self.n_hashes * self.bits % 64
        ):
            raise ValueError(
                "Signatures must fill whole 64-bit words with 1, 2, 4 or 8 bits for each minimum."
            )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def band_rows(self) -> int:
        """The maximum number of rows per LSH band that satisfies ``max_miss``, to minimize false positives."""
        widths = range(1, self.n_hashes + 1)
        return max(
            (
                r
                for r in widths
                if (1 - self.threshold**r) ** (self.n_hashes // r) <= self.max_miss
            ),
            default=1,
        )

    @cached_property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be compared exactly."""
        n = self.n_hashes
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        cdf = accumulate(
            comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            n
            - next(k for k, tail_prob in enumerate(cdf) if tail_prob > self.max_miss)
            + 0.5
        )

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        words, starts, offsets = self._windows(vocab_hashes[word_ids], offsets)
        hashes = words[starts]
        for shift in range(1, self.shingle_words):
            hashes = splitmix64(hashes) + words[starts + shift]
        return [
            _distinct(text_hashes)
            for text_hashes in np.split(splitmix64(hashes), offsets[1:-1])
        ]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, packed signature and LSH keys."""
        shingle_sets = self.shingle_hashes(texts)
        set_sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        min_hashes = np.zeros((len(shingle_sets), self.n_hashes), np.uint64)
        min_hashes[set_sizes > 0] = self._minima(
            np.concatenate(shingle_sets), lengths_to_offsets(set_sizes[set_sizes > 0])
        )
        min_hashes = splitmix64(
            min_hashes + (np.arange(self.n_hashes, dtype=np.uint64) << 32)
        )

        low_bits = (min_hashes & (1 << self.bits) - 1).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        banded = min_hashes[:, : self.n_hashes - self.n_hashes % self.band_rows]
        return {
            "n_shingles": pa.array(set_sizes),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
            ),
            "signature": to_vectors(signatures.view(np.int64)),
            "buckets": to_vectors(
                banded.reshape(len(shingle_sets), -1, self.band_rows)
                .sum(axis=2)
                .view(np.int64)
            ),
        }

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""
        low_bit_mask = lit(np.uint64(self._field_starts).astype(np.int64).item())
        n_mismatches = lit(0)
        for word in range(self.n_hashes * self.bits // 64):
            xor_bits = mismatch_bits = left[word].bitwiseXOR(right[word])
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    shiftrightunsigned(xor_bits, shift)
                )
            n_mismatches += bit_count(mismatch_bits.bitwiseAND(low_bit_mask))
        return self._corrected(n_mismatches)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity from two matrices of packed uint64 signatures."""
        xor_bits = mismatch_bits = left ^ right
        for shift in range(1, self.bits):
            mismatch_bits = mismatch_bits | xor_bits >> shift
        return self._corrected(
            np.bitwise_count(mismatch_bits & self._field_starts).sum(axis=-1)
        )

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of similar texts in a small batch, using exact Jaccard on unhashed shingles."""
        vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
        words, starts, offsets = self._windows(word_ids + 1, offsets)
        shingles = words[starts]
        for shift in range(1, self.shingle_words):
            ngram_keys = (
                shingles.astype(np.int64) * (len(vocabulary) + 1)
                + words[starts + shift]
            )
            shingles = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        shingles, text_ids = np.divmod(
            _distinct(
                shingles.astype(np.int64) * len(texts) + offsets_to_segment_ids(offsets)
            ),
            len(texts),
        )
        set_sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingles) > 1

        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        text_ids = text_ids[is_shared[shingles]]
        intersections = np.zeros((len(texts), len(texts)), np.int64)
        n_columns = np.count_nonzero(is_shared)
        for start in range(0, n_columns, BLOCK_COLUMNS):
            block = slice(*np.searchsorted(columns, [start, start + BLOCK_COLUMNS]))
            incidence = np.zeros(
                (len(texts), min(BLOCK_COLUMNS, n_columns - start)), np.float32
            )
            incidence[text_ids[block], columns[block] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        threshold = self.fraction
        return (intersections > 0) & (
            intersections * threshold.denominator
            >= threshold.numerator * (set_sizes[:, None] + set_sizes - intersections)
        )

    @cached_property
    def _field_starts(self) -> int:
        return sum(1 << start for start in range(0, 64, self.bits))

    def _corrected(self, n_mismatches):
        """Convert a mismatch count to a Jaccard estimate, correcting for the ``2 ** -bits`` low-bit collision rate."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 2.0**-self.bits))

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded words, the shingle start indices, and each text's offset into those indices.

        Each text is right-padded with zeros so that a short text still yields one full-width shingle.
        """
        padding = self.shingle_words - 1
        n_words = np.diff(offsets)
        n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
        starts = concat_ranges(
            offsets[:-1] + padding * np.arange(len(n_words)), n_shingles
        )
        return (
            np.insert(words, np.repeat(offsets[1:], padding), 0),
            starts,
            lengths_to_offsets(n_shingles),
        )

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each segment's minimum hash under each permutation (multiplication by an odd number mod 2**32)."""
        multipliers = (
            splitmix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)
        values = hashes.astype(np.uint32) | 1
        min_hashes = np.full((len(offsets) - 1, self.n_hashes), 2**32 - 1, np.uint32)
        for begin, end in pairwise(
            [*range(0, len(values), BLOCK_SHINGLES), len(values)]
        ):
            segments = slice(
                np.searchsorted(offsets, begin, side="right") - 1,
                np.searchsorted(offsets, end),
            )
            block, starts = values[begin:end], (offsets[segments] - begin).clip(0)
            block_minima = np.array(
                [
                    np.minimum.reduceat(block * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            np.minimum(min_hashes[segments], block_minima.T, out=min_hashes[segments])
        return min_hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``, which builds a hash table first."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
