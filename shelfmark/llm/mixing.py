"""Interleave sources at target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into blocks with a fixed number of characters.
``pfair.PfairSchedule`` assigns each block a slot. The schedule can start at any slot, so each task computes
one slot range and the combined result matches a sequential pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmark.llm.corpus import (
    doc_id,
    get_shuffle_partitions,
    text_or_empty,
    row_as_struct,
)
from shelfmark.llm.pfair import PfairSchedule, Turn
from shelfmark.session import MAX_TASKS, checkpoint

TURN_TYPE = pa.struct(
    {**dict.fromkeys(Turn._fields, pa.int64()), "weight_in_force": pa.float64()}
)

Source = str | None


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to relative weights. The ``None`` key matches rows with a null source, and omitted
    sources get zero weight. The mix ends just before the first weighted source is exhausted, so the proportions
    hold throughout. Weights for sources without any text are ignored.

    Without ``weights``, each source's weight is its size raised to ``exponent``. When a source is exhausted, the
    rest keep their relative proportions, so all text is scheduled and the remainder of a large source comes last.
    In this mode, a ``budget`` below 1 truncates the mix to that fraction of all blocks.

    Weights are not rounded, and ``slots_per_task`` has no effect on the result. Every task keeps a small amount
    of state per source, so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Mapping[Source, float] | None = None
    budget: float = 1.0
    exponent: float = 0.5
    block_chars: int = 8192
    slots_per_task: int = 1 << 16
    seed: int = 0
    max_sources: int = 50_000

    def __post_init__(self):
        if not (
            0 < self.budget <= 1 and self.block_chars > 0 and self.slots_per_task > 0
        ):
            raise ValueError(
                "The budget must be above 0 and at most 1, and block size and slots per task positive."
            )
        if not all(
            0 <= weight < float("inf") for weight in (self.weights or {}).values()
        ):
            raise ValueError("Weights must be finite and not negative.")


def schedule_blocks(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the schedule as one row per document segment, splitting documents at block boundaries.

    The columns are ``doc_id``, ``source``, its ``weight``, ``start`` and ``length`` (in characters of the text),
    ``block`` (within the source), ``offset`` (within the block), and the block's ``release``, ``deadline``
    and ``slot``. Sort by ``slot`` and ``offset`` to get the mix. ``weight`` is the source's initial share, and
    ``weight_in_force`` is its share at the block's release time, which grows as other sources are exhausted. Text
    excluded by explicit weights or a budget has null ``weight_in_force``, ``release``, ``deadline`` and ``slot``.
    The text column is never shuffled, and offsets for a skewed source are computed across many tasks.

    Null is treated as a regular source. A null or empty text yields one zero-length segment. Rows with null or
    duplicate ids are scheduled individually. Deadline ties are broken by source name, and empty input returns
    an empty result. Long texts span multiple blocks, and other columns are ignored.
    """
    rows, buckets, blocks_per_source = _assign_buckets(docs, doc_id(), mixture)
    block_size = mixture.block_chars
    doc_start = col("chars_before")
    doc_end = col("chars_before") + col("n_chars")
    block_ids = sequence(
        _int_div(doc_start, block_size),
        _int_div(greatest(doc_start, doc_end - 1), block_size),
    )
    segment_start = greatest(doc_start, col("block") * block_size)
    segment_end = least(doc_end, (col("block") + 1) * block_size)
    return _with_slots(
        _with_char_offsets(rows, buckets).withColumn("block", explode(block_ids)),
        blocks_per_source,
        mixture,
    ).select(
        "doc_id",
        "source",
        "weight",
        (segment_start - doc_start).alias("start"),
        (segment_end - segment_start).alias("length"),
        "block",
        (segment_start % block_size).alias("offset"),
        "release",
        "deadline",
        "slot",
        "weight_in_force",
    )


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the documents unsplit, ordered by their first segment in ``schedule_blocks``.

    Rows are dropped only when explicit weights or a budget leave their first block without a slot.
    """
    rows, buckets, blocks_per_source = _assign_buckets(docs, row_as_struct(), mixture)
    block_size = mixture.block_chars
    block_id = explode(
        sequence(
            _int_div(col("bucket_start"), block_size),
            _int_div(col("bucket_end"), block_size),
        )
    )
    slots = _with_slots(
        buckets.select("bucket", "bucket.source", block_id.alias("block")),
        blocks_per_source,
        mixture,
    )
    # Union the slots into each bucket as extra rows, because joining on block would shuffle the text again.
    combined = _with_char_offsets(
        rows.unionByName(
            slots.select("bucket", "block", "slot"), allowMissingColumns=True
        ),
        buckets,
    )
    block_window = Window.partitionBy(
        "bucket", coalesce("block", _int_div(col("chars_before"), block_size))
    )
    mixed = combined.withColumn("slot", F.max("slot").over(block_window)).where(
        col("draw").isNotNull()
    )
    if mixture.weights is not None or mixture.budget < 1:
        mixed = mixed.where(col("slot").isNotNull())
    return mixed.orderBy(asc_nulls_last("slot"), "chars_before", "draw").select("row.*")


def earliest_deadline_first(shares: list[int]) -> list[list[int]]:
    """Return the slots assigned to each source within one period of ``sum(shares)`` slots."""
    slots: list[list[int]] = [[] for _ in shares]
    for turn in PfairSchedule(shares, shares).turns():
        slots[turn.number].append(turn.slot)
    return slots


def _assign_buckets(
    docs: DataFrame, passthrough_col: Column, mixture: MixtureConfig
) -> tuple[DataFrame, DataFrame, dict[Source, int]]:
    """Return the hash-bucketed rows, each bucket's character range in its source, and the block count per source."""
    bucket_bits = (16 * get_shuffle_partitions(docs)).bit_length()
    n_chars = length(text_or_empty()).cast("long")
    rows = docs.select(
        passthrough_col,
        col("source").cast("string").alias("source"),
        n_chars.alias("n_chars"),
        xxhash64(lit(mixture.seed), doc_id(), text_or_empty()).alias("draw"),
    ).withColumn(
        "bucket", struct("source", shiftright("draw", 64 - bucket_bits).alias("number"))
    )

    buckets = checkpoint(rows.groupBy("bucket").agg(F.sum("n_chars").alias("n_chars")))
    source_totals = (
        buckets.groupBy("bucket.source")
        .agg(F.sum("n_chars"))
        .orderBy("source")
        .take(mixture.max_sources + 1)
    )
    if len(source_totals) > mixture.max_sources:
        raise ValueError(
            f"The column source holds more than {mixture.max_sources} sources. Raise max_sources."
        )

    start = _sum_preceding_chars("bucket.source", "bucket.number")
    bucket_ranges = buckets.select(
        "bucket",
        start.alias("bucket_start"),
        (start + col("n_chars")).alias("bucket_end"),
    )
    return (
        rows,
        bucket_ranges,
        {source: -(-n // mixture.block_chars) for source, n in source_totals if n},
    )


def _with_char_offsets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add ``chars_before``, each row's offset in its source: the bucket start plus the offset within the bucket."""
    return rows.join(buckets, "bucket").withColumn(
        "chars_before", col("bucket_start") + _sum_preceding_chars("bucket", "draw")
    )


def _sum_preceding_chars(partition_col: str, order_col: str) -> Column:
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_chars").over(cumulative_window) - col("n_chars")


def _with_slots(
    blocks: DataFrame, blocks_per_source: dict[Source, int], mixture: MixtureConfig
) -> DataFrame:
    """Add ``weight``, ``release``, ``deadline`` and ``slot``. The driver holds only a few numbers per source."""
    if mixture.weights is None:
        weights = {
            source: size**mixture.exponent for source, size in blocks_per_source.items()
        }
    else:
        weights = {
            source: mixture.weights[source]
            for source in blocks_per_source
            if mixture.weights.get(source)
        }
    shares = _to_integer_shares(list(weights.values()))
    block_counts = [blocks_per_source[source] for source in weights]
    total_shares = sum(shares)
    n_blocks = sum(block_counts)
    slots_per_task = mixture.slots_per_task
    if mixture.weights is None:
        schedule, n_slots = PfairSchedule(shares, block_counts), ceil(
            mixture.budget * n_blocks
        )
    else:
        # Schedule as if every source were unlimited, then stop at the first block past the end of its source.
        schedule = PfairSchedule(shares, [share * (n_blocks + 1) for share in shares])
        earliest_exhaustion = min(
            (
                count * total_shares // share
                for count, share in zip(block_counts, shares)
            ),
            default=0,
        )
        n_slots = next(
            (
                turn.slot
                for turn in schedule.turns(earliest_exhaustion)
                if turn.block >= block_counts[turn.number]
            ),
            0,
        )

    def compute_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start_slot in (
            start_slot for batch in batches for start_slot in batch["id"].to_pylist()
        ):
            turns = islice(
                schedule.turns(start_slot), min(slots_per_task, n_slots - start_slot)
            )
            records = [
                (*turn, schedule.weight_at(turn.number, turn.release)) for turn in turns
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, TURN_TYPE))

    spark = blocks.sparkSession
    start_slots = spark.range(
        0,
        n_slots,
        slots_per_task,
        max(1, min(MAX_TASKS, ceil(n_slots / slots_per_task))),
    )
    sources = pa.table(
        {
            "name": pa.array(list(weights), pa.string()),
            "number": pa.array(range(len(weights)), pa.int64()),
            "weight": pa.array(
                [share / total_shares for share in shares], pa.float64()
            ),
        }
    )
    # Force a sort-merge join: Spark would estimate the output size from the small input and broadcast all turns.
    turns = start_slots.mapInArrow(compute_turns, from_arrow_type(TURN_TYPE)).hint(
        "merge"
    )
    return (
        blocks.join(
            broadcast(spark.createDataFrame(sources)),
            col("source").eqNullSafe(col("name")),
            "left",
        )
        .join(turns, ["number", "block"], "left")
        .withColumn("weight", coalesce("weight", lit(0.0)))
    )


def _to_integer_shares(weights: list[float]) -> list[int]:
    """Scale ``weights`` to integers with exactly the same ratios, based on their decimal string representations."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
