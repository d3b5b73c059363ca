"""Language-independent counts and shape features for the lines in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfmark.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    splitmix64,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]”»]*$"""
LONG_WORD_CHARS = 30
SHORT_LINE_WORDS = 16
REPEAT_WINDOW = 8


class LineBatch:
    """The non-blank lines of a batch of texts. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``.

    Character statistics are computed once per distinct word in the batch, then summed per line.
    """

    SLICE_BYTES = 2 << 20

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        n_lines = lines_by_text.value_lengths().to_numpy()
        self._vocabulary, self._ids, word_offsets = split_words(all_lines)
        has_word = np.diff(word_offsets) > 0
        self._texts = all_lines.filter(has_word)
        self.numbers = concat_ranges(0, n_lines)[has_word]
        self.offsets = lengths_to_offsets(has_word)[lengths_to_offsets(n_lines)]
        self.n_words = np.diff(word_offsets)[has_word]
        self.is_short = self.n_words <= SHORT_LINE_WORDS
        self._word_offsets = lengths_to_offsets(self.n_words)

        self._word_chars = pc.utf8_length(self._vocabulary).to_numpy()
        self._word_symbols = self._bytes_among(SYMBOLS)
        self.n_chars, self.n_symbols = self._total(self._word_chars), self._total(
            self._word_symbols
        )

        line_ids = self._texts.dictionary_encode().indices.to_numpy()
        self.is_repeat = np.ones(len(line_ids), bool)
        self.is_repeat[
            np.unique(
                offsets_to_segment_ids(self.offsets) * len(line_ids) + line_ids,
                return_index=True,
            )[1]
        ] = False

    def as_bytes(self, line_indices: np.ndarray) -> list[bytes]:
        return self._texts.take(line_indices).cast(pa.large_binary()).to_pylist()

    def features(self) -> dict[str, np.ndarray]:
        """Return feature arrays keyed by name, each with one value per line ranging from 0 to about 1."""
        words = self._vocabulary
        line_positions = concat_ranges(0, np.diff(self.offsets))
        first_words = words.take(self._ids[self._word_offsets[:-1]])
        last_words = words.take(self._ids[self._word_offsets[1:] - 1])
        is_long_word = (self._word_chars > LONG_WORD_CHARS) & _to_numpy_mask(
            pc.string_is_ascii(words)
        )
        is_short = self.is_short
        is_first = line_positions == 0
        is_last = np.roll(line_positions == 0, -1)
        repeats_previous_word = np.diff(self._ids, prepend=-1) == 0
        repeats_previous_word[self._word_offsets[:-1]] = False
        return {
            "bias": np.ones(len(line_positions)),
            "log_words": np.log(self.n_words.clip(max=128)) / np.log(128),
            "text_share": self.n_chars
            / segment_sums(self.n_chars, self.offsets)[
                offsets_to_segment_ids(self.offsets)
            ],
            "upper_share": self._total(
                self._word_chars * _to_numpy_mask(pc.utf8_is_upper(words))
            )
            / self.n_chars,
            "digit_share": self._total(self._bytes_among(DIGITS)) / self.n_chars,
            "symbol_words": self._total(self._word_symbols > 0) / self.n_words,
            "shouted_words": self._total(_to_numpy_mask(pc.ends_with(words, "!")))
            / self.n_words,
            "letterless_words": self._total(
                ~_to_numpy_mask(pc.match_substring_regex(words, r"\pL"))
            )
            / self.n_words,
            "echoed_words": segment_sums(repeats_previous_word, self._word_offsets)
            / self.n_words,
            "long_words": self._total(is_long_word) / self.n_words,
            "starts_upper": _to_numpy_mask(
                pc.match_substring_regex(first_words, r"^\p{Lu}")
            ),
            "ends_sentence": _to_numpy_mask(
                pc.match_substring_regex(last_words, SENTENCE_END_PATTERN)
            ),
            "is_repeat": self.is_repeat,
            "is_short": is_short,
            "is_header": is_short & is_first & ~is_last,
            "is_footer": is_short & is_last & ~is_first,
        }

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text covered by an n-gram of ``REPEAT_WINDOW`` words that repeats in that text."""
        offsets = self._word_offsets[self.offsets]
        in_repeated_ngram = np.zeros(len(self._ids), bool)
        if len(self._ids) >= REPEAT_WINDOW:
            text_ids = offsets_to_segment_ids(offsets)
            starts = np.flatnonzero(
                text_ids[: 1 - REPEAT_WINDOW] == text_ids[REPEAT_WINDOW - 1 :]
            )
            # Use hashes to find the few candidate duplicate n-grams, then verify them by exact comparison.
            hashes = splitmix64((text_ids << 32 | self._ids).astype(np.uint64))
            for width in (1, 2, 4):
                hashes = splitmix64(hashes[:-width]) + hashes[width:]
            starts = starts[_is_duplicated(hashes[starts])]
            ngrams = sliding_window_view(self._ids, REPEAT_WINDOW)[starts]
            ngrams = np.column_stack([text_ids[starts].astype(np.int32), ngrams])
            starts = starts[
                _is_duplicated(ngrams.view(f"V{4 * (REPEAT_WINDOW + 1)}").ravel())
            ]
            for shift in range(REPEAT_WINDOW):
                in_repeated_ngram[starts + shift] = True
        return segment_sums(in_repeated_ngram, offsets)

    def _bytes_among(self, target_bytes: bytes) -> np.ndarray:
        data, offsets = flatten_bytes(self._vocabulary)
        lookup_table = np.zeros(256, bool)
        lookup_table[list(target_bytes)] = True
        return segment_sums(lookup_table[data], offsets)

    def _total(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self._ids], self._word_offsets)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
