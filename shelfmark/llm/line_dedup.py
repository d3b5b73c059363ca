"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., 2003).

A window is the shortest span starting or ending at a line that meets the length threshold, and its minimum line
hash is its fingerprint. Identical windows select the same line, so every duplicate run is guaranteed to share
fingerprints with its earlier occurrence. Positions are joined on fingerprint, and each match is extended in both
directions using the neighbouring line hashes stored with the two positions.

Winnowing may miss runs shorter than its window. When such runs qualify, as a one-line footer does by default,
a second pass applies shorter windows to only the lines that the first pass didn't cover.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.functions.binding import bind
from shelfmark.llm.corpus import (
    ROW_KEY,
    doc_id,
    select_id_and_text,
    row_key_columns,
    save,
    aggregate_for_skew_join,
    text_or_empty,
    row_as_struct,
)

# Minimum number of lines in a first-pass window, unless fewer lines already reach ``min_words``.
WINDOW_LINES = 3

# The concatenated 128-bit hashes of a row's non-blank lines, and each line's word count.
HASHED_LINES_SCHEMA = "doc long, variant long, digests binary, n_words array<int>"

# ``ahead`` holds the hashes of the selected and following lines; ``behind`` holds the preceding ones, nearest first.
POSITION_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "doc": pa.int64(),
        "variant": pa.int64(),
        "line": pa.int32(),
        "behind": pa.list_(pa.int64()),
        "ahead": pa.list_(pa.int64()),
        "windows": pa.list_(pa.int64()),
    }
)
NON_BLANK_PATTERN = r"[^\x20\x09-\x0D]"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_words: int = 50
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` for each row.

    A run of consecutive lines qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A line is
    removed if it belongs to a qualifying run that also starts earlier, either in a document with a lower id or
    in the same document. Runs are detected on the input, before any removal. Lines are split on line feeds,
    indexed from 0, and compared with surrounding ASCII whitespace stripped. Blank lines are ignored for matching
    but removed if both non-blank neighbours are. A single line qualifies by default, since most boilerplate is
    one short line; raise ``min_lines`` to keep such lines.

    A null text stays null and, like an empty text, has 0 lines. Null ids sort last. Rows that share an id are
    ordered by text hash; exact duplicate rows count as the same document and get the same result. Empty input
    gives an empty result. Very long texts are read in full, in time linear in their line count. Other columns
    are ignored.
    """
    keyed_docs = docs.select(
        doc_id(), col("text").cast("string").alias("text"), *row_key_columns()
    )
    annotated_docs = _with_removed_lines(
        keyed_docs, "text", _find_duplicate_runs(docs, min_lines, min_words)
    )
    return annotated_docs.select(
        "doc_id",
        _remaining_text("text").alias("text"),
        when(col("text") != "", size(split("text", "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_words: int = 50
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in ``remove_repeated_lines``, dropping rows that become blank."""
    keyed_docs = docs.select(row_as_struct(), *row_key_columns())
    annotated_docs = _with_removed_lines(
        keyed_docs, "row.text", _find_duplicate_runs(docs, min_lines, min_words)
    )
    deduped_docs = annotated_docs.withColumn(
        "row", col("row").withField("text", _remaining_text("row.text"))
    )
    return deduped_docs.where(
        (size("removed_lines") == 0) | col("row.text").rlike(NON_BLANK_PATTERN)
    ).select("row.*")


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of each original that appears in ``docs`` with some lines removed.

    Texts that are unchanged or contain a line missing from the original are excluded, as are null ids. If several
    texts in ``docs`` share an id, only one is looked up.
    """
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    remaining_hashes = aggregate_for_skew_join(
        select_id_and_text(docs), ["doc_id"], rest=F.min(line_hashes)
    )
    has_removed_lines = (size("rest") < size(line_hashes)) & (
        size(array_except("rest", line_hashes)) == 0
    )
    return save(
        select_id_and_text(originals)
        .join(remaining_hashes, "doc_id")
        .where(has_removed_lines)
        .drop("rest"),
        "earlier-texts",
    )


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the ``runs`` to remove from each affected row, as inclusive index ranges over its non-blank lines."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run must have at least one line and one word.")

    hashed_lines = compute_line_hashes(docs, min_words)
    runs = find_matching_runs(
        winnow(hashed_lines, max(min_lines, WINDOW_LINES), min_words)
    )
    if min_lines < WINDOW_LINES:
        runs = save(runs, "line-runs")
        runs = runs.union(
            find_matching_runs(
                winnow(hashed_lines, min_lines, min_words, _collect_runs_by_row(runs))
            )
        )
    return _collect_runs_by_row(runs)


def _collect_runs_by_row(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*ROW_KEY).agg(collect_set("run").alias("runs"))


def compute_line_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """Hash all non-blank lines in one scan and save the result with ``HASHED_LINES_SCHEMA``.

    Word counting stops once a line exceeds ``min_words``.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, n_words = [], []
            for text in batch["text"]:
                lines = [
                    line for line in map(bytes.strip, text.as_py().split(b"\n")) if line
                ]
                digests.append(b"".join(map(xxhash.xxh3_128_digest, lines)))
                n_words.append([len(line.split(None, min_words)) for line in lines])
            line_columns = [
                pa.array(digests, pa.binary()),
                pa.array(n_words, pa.list_(pa.int32())),
            ]
            yield pa.record_batch(
                [batch["doc"], batch["variant"], *line_columns],
                [*ROW_KEY, "digests", "n_words"],
            )

    texts = docs.select(
        *row_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    return save(texts.mapInArrow(hash_lines, HASHED_LINES_SCHEMA), "line-hashes")


def winnow(
    hashed_lines: DataFrame,
    min_lines: int,
    min_words: int,
    known_runs: DataFrame | None = None,
) -> DataFrame:
    """Save a ``POSITION_TYPE`` row for each line selected as a window's fingerprint.

    Windows inside ``known_runs`` are skipped, since other windows can match their earlier occurrence instead.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (fingerprint, doc, variant, *position)
                for doc, variant, digests, n_words, runs in zip(
                    *batch.to_pydict().values()
                )
                for fingerprint, *position in _select_fingerprints(
                    digests, n_words, runs or [], min_lines, min_words
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, POSITION_TYPE))

    empty_runs = F.array().cast("array<int>")
    lines_with_runs = (
        hashed_lines.withColumn("runs", empty_runs)
        if known_runs is None
        else hashed_lines.join(known_runs, ROW_KEY, "left")
    )
    return save(
        lines_with_runs.mapInArrow(fingerprint_batches, from_arrow_type(POSITION_TYPE)),
        "line-fingerprints",
    )


def find_matching_runs(positions: DataFrame) -> DataFrame:
    """Return the row key and ``run`` for each match with an earlier position, extended in both directions."""
    duplicate_fingerprints = aggregate_for_skew_join(
        positions, ["fingerprint"], n=count("*")
    ).where("n > 1")
    position = struct(*ROW_KEY, "line", "behind", "ahead")
    candidates = positions.join(
        duplicate_fingerprints, "fingerprint", "left_semi"
    ).select("fingerprint", explode("windows").alias("window"), position.alias("here"))
    # Matching each window to its earliest occurrence finds every duplicate without a quadratic join on common lines.
    first_occurrences = aggregate_for_skew_join(
        candidates, ["fingerprint", "window"], there=F.min("here")
    )
    matches = candidates.join(first_occurrences, ["fingerprint", "window"]).where(
        col("here") != col("there")
    )
    run = struct(
        (col("here.line") - _common_prefix_length("here.behind", "there.behind")).alias(
            "first"
        ),
        (
            col("here.line") + _common_prefix_length("here.ahead", "there.ahead") - 1
        ).alias("last"),
    )
    return matches.select("here.doc", "here.variant", run.alias("run"))


def _select_fingerprints(
    digests: bytes,
    n_words: list[int],
    known_runs: list[dict],
    min_lines: int,
    min_words: int,
) -> Iterator[tuple]:
    """Yield each selected line's fingerprint, index, context hashes and the hashes of the windows that selected it.

    One half of a line's 128-bit hash is the selection and join key; the other is used for comparison. The context
    extends as far as a window can, so the matches within a long run overlap and cover it completely.
    """
    hash_halves = array("q", digests)
    join_keys = hash_halves[::2]
    hashes = hash_halves[1::2]
    n_lines = len(n_words)
    windows_by_line = defaultdict(list)
    run_ends = {
        run["first"]: run["last"] + 1
        for run in sorted(known_runs, key=lambda run: run["last"])
    }
    covered_until = list(
        accumulate((run_ends.get(line, 0) for line in range(n_lines)), max)
    )
    backward_windows = {
        (n_lines - end, n_lines - start)
        for start, end in _windows(n_words[::-1], min_lines, min_words)
    }
    for start, end in backward_windows.union(_windows(n_words, min_lines, min_words)):
        if end > covered_until[start]:
            selected_line = min(range(start, end), key=join_keys.__getitem__)
            windows_by_line[selected_line].append(
                xxhash.xxh3_64_intdigest(hashes[start:end]) >> 1
            )
    for line, window_hashes in windows_by_line.items():
        behind = hashes[max(0, line - min_lines) : line][::-1]
        ahead = hashes[line : line + min_lines + 1]
        yield join_keys[line], line, behind.tolist(), ahead.tolist(), window_hashes


def _windows(
    n_words: list[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest half-open range from each line that reaches ``min_lines`` or ``min_words``, if any."""
    for start in range(len(n_words)):
        end, word_count = start, 0
        while end < len(n_words) and end - start < min_lines and word_count < min_words:
            end, word_count = end + 1, word_count + n_words[end]
        if end - start == min_lines or word_count >= min_words:
            yield start, end


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _with_removed_lines(keyed_docs: DataFrame, text: str, runs: DataFrame) -> DataFrame:
    """Add ``removed_lines``: the sorted indices of lines in ``runs`` and of blank lines between two such lines."""
    duplicate_lines = flatten(
        transform("runs", lambda run: sequence(run["first"], run["last"]))
    )
    gap_starts = array_intersect(
        duplicate_lines, transform(duplicate_lines, lambda line: line - 1)
    )

    def to_removed_indices(non_blank_indices: Column) -> Column:
        gaps = flatten(
            transform(
                gap_starts,
                lambda line: sequence(
                    non_blank_indices[line], non_blank_indices[line + 1]
                ),
            )
        )
        return sort_array(
            array_union(
                transform(duplicate_lines, lambda line: non_blank_indices[line]), gaps
            )
        )

    non_blank_indices = array_compact(
        transform(
            split(text, "\n"), lambda line, i: when(line.rlike(NON_BLANK_PATTERN), i)
        )
    )
    removed_lines = when(
        col("runs").isNotNull(), bind(non_blank_indices, to_removed_indices)
    ).otherwise(F.array())
    return keyed_docs.join(runs, ROW_KEY, "left").withColumn(
        "removed_lines", removed_lines
    )


def _remaining_text(text: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size("removed_lines") > 0, bind(split(text, "\n"), join_remaining_lines)
    ).otherwise(col(text))
