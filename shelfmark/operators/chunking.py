"""Split documents into pages and chunks. Each document is split within its partition, without a shuffle."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.functions.splitting import (
    DOCUMENT_SPLITTER,
    PAGE_SPLITTER,
    RecursiveTextSplitter,
    trimmed_spans,
)
from shelfmark.functions.text import PAGE_MARKER, file_name, has_text, preview, strip
from shelfmark.operators.numbering import with_running_totals

TEXT_COLUMN = "clean_markdown_text"

CHUNK_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "chunk": pa.string(),
            "char_start": pa.int32(),
            "char_end": pa.int32(),
            "pages": pa.list_(pa.int32()),
        }
    )
)


def split_page_texts(text: Column | str) -> Column:
    """Split text on page markers and trim each page, keeping empty pages."""
    return transform(split(text, PAGE_MARKER), strip)


def split_pages(documents: DataFrame, text: str = TEXT_COLUMN) -> DataFrame:
    """Return one ``path, page_num, text`` row per non-empty page; empty pages leave gaps in the numbering."""
    pages = documents.select(
        "path", posexplode(split_page_texts(text)).alias("place", "text")
    )
    return pages.where(col("text") != "").select(
        "path", (col("place") + 1).alias("page_num"), "text"
    )


def chunk(
    rows: DataFrame,
    text: str = TEXT_COLUMN,
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> DataFrame:
    """Explode into one row per chunk, replacing the text column with ``chunk_no`` and ``chunk``."""
    passthrough_cols = rows.drop(text).columns
    chunked = rows.select(*passthrough_cols, splitter.as_udf()(text).alias("_chunks"))
    return chunked.select(
        *passthrough_cols, posexplode("_chunks").alias("chunk_no", "chunk")
    )


def locate_chunks(
    rows: DataFrame,
    text: str = TEXT_COLUMN,
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> DataFrame:
    """Split like ``chunk``, adding each chunk's source location for citation and display.

    ``char_start`` (inclusive) and ``char_end`` (exclusive) are the chunk's exact zero-based code point offsets.
    ``pages`` lists the page numbers that the chunk overlaps in ascending order, ignoring whitespace and page markers.
    """

    @arrow_udf(from_arrow_type(CHUNK_SPANS_TYPE))
    def split_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_with_offsets(value or "", splitter) for value in texts.to_pylist()],
            CHUNK_SPANS_TYPE,
        )

    passthrough_cols = rows.drop(text).columns
    chunked = rows.select(
        *passthrough_cols, split_batch.asNondeterministic()(text).alias("_chunks")
    )
    return chunked.select(
        *passthrough_cols, posexplode("_chunks").alias("chunk_no", "_chunk")
    ).select(*passthrough_cols, "chunk_no", "_chunk.*")


def _split_with_offsets(text: str, splitter: RecursiveTextSplitter) -> list[tuple]:
    """Return chunks with offsets and page numbers. Chunks and pages are both trimmed, so any overlap contains text."""
    pages = text.split(PAGE_MARKER)
    pages_with_offsets = zip(
        accumulate((len(page) + len(PAGE_MARKER) for page in pages), initial=0), pages
    )
    page_spans = [
        (page_num, *span)
        for page_num, page in enumerate(pages_with_offsets, 1)
        for span in trimmed_spans([page])
    ]
    page_nums, starts, ends = zip(*page_spans) if page_spans else ((), (), ())
    return [
        (
            text[start:end],
            start,
            end,
            page_nums[bisect_right(ends, start) : bisect_left(starts, end)],
        )
        for start, end in splitter.spans(text)
    ]


def chunk_each_page(
    pages: DataFrame,
    splitter: RecursiveTextSplitter = PAGE_SPLITTER,
    offsets: bool = False,
) -> DataFrame:
    """Chunk each page independently. The ``id`` label repeats across documents, so it is not a unique key.

    ``offsets`` adds each chunk's ``char_start`` and ``char_end`` within its page.
    """
    label = format_string("chunk_id_%d_%d", "page_num", "chunk_no").alias("id")
    chunk_fn, offset_cols = (
        (locate_chunks, ["char_start", "char_end"]) if offsets else (chunk, [])
    )
    return chunk_fn(pages, "text", splitter).select(
        "path", "page_num", "chunk_no", label, "chunk", *offset_cols
    )


def chunk_with_sequential_ids(
    documents: DataFrame,
    text: str = TEXT_COLUMN,
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> DataFrame:
    """Return chunks with a zero-based sequential ``id``, ordered by path and position.

    Documents are sorted before splitting so that the sort's sampling pass does not run the splitter too.
    """
    chunks = chunk(documents.select("path", text).orderBy("path"), text, splitter)
    return with_running_totals(chunks, "id").select("id", "path", "chunk_no", "chunk")


def fixed_windows(
    rows: DataFrame, text: str = "text", size: int = 2000, overlap: int = 200
) -> DataFrame:
    """Replace the text with overlapping windows and their offsets; dropped blank windows leave gaps in the numbering.

    A single regex scans the text once, whereas ``substring`` rescans from the start for every
    window. The next window is emitted only if more than ``overlap`` characters remain.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap ({overlap}) must be at least 0 and below the size ({size})."
        )
    step = size - overlap
    pattern = rf"(?s)\G(?:\A|(?=.{{{overlap + 1}}}))(?=(.{{1,{size}}}+)).{{1,{step}}}+"
    passthrough_cols = rows.drop(text).columns
    windows = rows.select(
        *passthrough_cols,
        posexplode(regexp_extract_all(text, lit(pattern), 1)).alias(
            "chunk_no", "chunk"
        ),
    )
    start = col("chunk_no") * step
    return windows.where(has_text("chunk")).select(
        *passthrough_cols,
        "chunk_no",
        start.alias("char_start"),
        (start + F.length("chunk")).alias("char_end"),
        "chunk",
    )


def count_chunks(
    documents: DataFrame,
    text: str = TEXT_COLUMN,
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> DataFrame:
    """Return page counts, chunk counts and chunk lengths per document, plus a total row even for empty input."""
    chunked = documents.select("path", text, splitter.as_udf()(text).alias("chunks"))
    lengths = transform("chunks", F.length)
    document_stats = chunked.select(
        "path",
        coalesce(
            array_size(F.filter(split(text, PAGE_MARKER), has_text)), lit(0)
        ).alias("n_pages"),
        F.size("chunks").alias("n_chunks"),
        aggregate(
            lengths, lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("chunk_chars"),
        array_max(lengths).alias("longest"),
    )
    # Emit each document under both its own key and the total key, so the texts are split only once.
    grouping_keys = expr("stack(2, 'document', path, 'total', '')").alias(
        "level", "path"
    )
    metric_cols = document_stats.drop("path").columns
    empty_total = documents.sparkSession.sql(
        "SELECT 'total', '', 0, 0, 0L, cast(NULL AS int)"
    )
    rollup_rows = document_stats.select(grouping_keys, *metric_cols).union(empty_total)
    sums = (F.sum(name).alias(name) for name in ("n_pages", "n_chunks", "chunk_chars"))
    return rollup_rows.groupBy("level", "path").agg(
        *sums, F.max("longest").alias("longest")
    )


def describe_chunks(chunks: DataFrame, batch_size: int) -> DataFrame:
    """Return a single row of chunk size statistics and the number of embedding calls required.

    The median is exact: it comes from a length histogram, which is bounded by the chunk size.
    Distinct texts are counted by their SHA-256, so the texts themselves aren't shuffled.
    """
    text_counts = chunks.groupBy(
        unhex(sha2("chunk", 256)), F.length("chunk").alias("length")
    ).count()
    length_counts = text_counts.groupBy("length").agg(
        F.sum("count").alias("n"), count("*").alias("n_distinct")
    )
    totals = length_counts.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_chunks"),
        coalesce(F.sum("n_distinct"), lit(0)).alias("n_distinct"),
        coalesce(F.sum(col("n") * col("length")), lit(0)).alias("total_chars"),
        sort_array(collect_list(struct("length", "n"))).alias("histogram"),
    )

    def accumulate_to_median(acc: Column, bucket: Column) -> Column:
        next_acc = struct(
            bucket["length"].alias("length"), (acc["n"] + bucket["n"]).alias("n")
        )
        return when(acc["n"] * 2 < col("n_chunks"), next_acc).otherwise(acc)

    initial_acc = struct(
        lit(None).cast("int").alias("length"), lit(0).cast("bigint").alias("n")
    )
    return totals.select(
        "n_chunks",
        "n_distinct",
        "total_chars",
        try_divide("total_chars", "n_chunks").alias("mean_chars"),
        aggregate("histogram", initial_acc, accumulate_to_median)["length"].alias(
            "median_chars"
        ),
        ceil(col("n_chunks") / batch_size).alias("n_calls"),
    )


def compare_settings(settings: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Return chunk statistics per setting. ``settings`` maps each name to its chunks and embedding batch size."""
    summaries = (
        describe_chunks(*args).select(lit(name).alias("setting"), "*")
        for name, args in settings.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def preview_chunks_at(chunks: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return short previews of the chunks at the given positions in id order, using top-k to avoid a full sort."""
    preview_struct = struct(
        "id",
        file_name("path").alias("file_name"),
        preview("chunk").alias("preview"),
        array_size("embedding").alias("width"),
    )
    top_k = (
        chunks.select("id", preview_struct.alias("shown"))
        .orderBy("id")
        .limit(max(positions) + 1)
    )
    ordered = top_k.agg(sort_array(collect_list("shown")).alias("rows")).select(
        posexplode("rows")
    )
    return ordered.where(col("pos").isin(*positions)).select(
        col("pos").cast("bigint").alias("position"), "col.*"
    )
