"""Recursive splitting of text into overlapping chunks at natural boundaries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from shelfmark.functions.text import WHITESPACE


@dataclass(frozen=True)
class RecursiveTextSplitter:
    """Split text into chunks of at most ``size`` code points, overlapping by at most ``overlap``.

    The text is split before each occurrence of the first separator it contains, and the pieces are
    merged into chunks. An oversized piece is split recursively with the remaining separators; the
    empty separator splits between any two code points.
    """

    size: int
    overlap: int
    separators: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"The overlap ({self.overlap}) must be at least 0 and below the size ({self.size})."
            )

    def split(self, text: str | None) -> list[str]:
        """Return the trimmed, non-empty chunks in order."""
        return [text[start:end] for start, end in self.spans(text)]

    def spans(self, text: str | None) -> list[tuple[int, int]]:
        """Return each chunk's ``(start, end)`` code point offsets, zero-based and end-exclusive."""
        return trimmed_spans(self._cut(text or "", 0, self.separators))

    def as_udf(self):
        """Return a UDF that chunks text, marked nondeterministic so the optimizer won't evaluate it twice."""

        @arrow_udf("array<string>")
        def split_into_chunks(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.split(text) for text in texts.to_pylist()], pa.list_(pa.string())
            )

        return split_into_chunks.asNondeterministic()

    def _cut(
        self, text: str, offset: int, separators: tuple[str, ...]
    ) -> Iterator[tuple[int, str]]:
        level = next(
            (i for i, separator in enumerate(separators) if separator in text), None
        )
        if len(text) < self.size or level is None:
            yield offset, text
            return
        bounds = _split_offsets(text, separators[level])
        start = 0
        while start < len(bounds) - 1:
            if bounds[start + 1] - bounds[start] >= self.size:
                yield from self._cut(
                    text[bounds[start] : bounds[start + 1]],
                    offset + bounds[start],
                    separators[level + 1 :],
                )
                start += 1
                continue
            end = bisect_right(bounds, bounds[start] + self.size) - 1
            yield offset + bounds[start], text[bounds[start] : bounds[end]]
            if end == len(bounds) - 1:
                return
            # Start the next chunk as early as the overlap allows while leaving room for the next piece.
            start = min(
                end,
                bisect_left(
                    bounds, max(bounds[end] - self.overlap, bounds[end + 1] - self.size)
                ),
            )


def trimmed_spans(segments: Iterable[tuple[int, str]]) -> list[tuple[int, int]]:
    """Convert ``(offset, text)`` segments to whitespace-trimmed ``(start, end)`` spans, dropping blank ones."""
    spans = (
        (
            offset + len(text) - len(text.lstrip(WHITESPACE)),
            offset + len(text.rstrip(WHITESPACE)),
        )
        for offset, text in segments
    )
    return [(start, end) for start, end in spans if start < end]


def _split_offsets(text: str, separator: str) -> list[int] | range:
    """Return the start offset of each non-empty piece, followed by the length of the text."""
    if not separator:
        return range(len(text) + 1)
    head, *rest = text.split(separator)
    ends = list(
        accumulate((len(separator) + len(piece) for piece in rest), initial=len(head))
    )
    return [0, *ends] if head else ends


# Chunk size, overlap and separators for whole documents and for single pages.
DOCUMENT_SPLITTER = RecursiveTextSplitter(
    2000, 200, ("\n== page ==\n", "== page ==", "\n\n", "\n", " ", "")
)
PAGE_SPLITTER = RecursiveTextSplitter(1500, 300, ("\n\n", "\n", " ", ", ", ""))
