"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back
as the next stage's input, so losing an executor recomputes at most part of one stage. All stages but the
last preserve their input columns, including extra columns of any name. Every stage processes texts
of any length without truncation, and returns an empty table for empty input.

When run as a script, it keeps each stage's output and resumes from the last completed stage:

    spark-submit corpus_pipeline.py DATA_DIR WORK_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfmark.llm.corpus import clearing_shuffles, sort_by_file_order, save
from shelfmark.llm.language import drop_unidentified, train_dictionaries
from shelfmark.llm.line_dedup import drop_repeated_lines, get_original_texts
from shelfmark.llm.mixing import mix_documents
from shelfmark.llm.near_dedup import drop_near_duplicates
from shelfmark.llm.packing import pack_pieces
from shelfmark.llm.queries import SEQUENCE_TOKENS, tokenize_with_defaults
from shelfmark.llm.stages import run_stages
from shelfmark.session import get_session, apply_tuning_defaults
from shelfmark.sources.tables import load, load_repartitioned


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which no language dictionary gives clearly the best compression.

    This includes ties and texts that are null, empty or contain no letters. A null ``lang`` is filled with
    the predicted language. Other nulls and duplicate rows pass through unchanged.
    """
    apply_tuning_defaults(spark)
    return drop_unidentified(docs, train_dictionaries(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines, and drop documents that contain only duplicates.

    A line is kept in the document with the lowest id, nulls last. Null texts, empty texts and duplicate rows
    pass through. ``n_chars`` is recomputed.
    """
    apply_tuning_defaults(spark)
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity of at least 0.8).

    Line deduplication removes the text that near-duplicates share, so shortened documents are also compared
    using their original text in ``sf_dir``. Texts without words and rows with a null id are not clustered
    and are kept. Duplicate rows are reduced to one.
    """
    apply_tuning_defaults(spark)
    with clearing_shuffles(spark):
        return drop_near_duplicates(
            docs, earlier=get_original_texts(docs, load(spark, sf_dir, "documents"))
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all documents, downweighting large sources so that their excess documents come last.

    Rows with a null source are treated as one source. Null and empty texts have zero size, and duplicate
    rows are placed consecutively. Deadline ties are broken by source name.
    """
    apply_tuning_defaults(spark)
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack neighbouring documents into 4096-token sequences, with sequence ids ascending in mix order.

    Every row is packed, including duplicates. A null or empty text yields only the end token, and only texts
    longer than a sequence are split. Pieces of equal length are placed in mix order.
    """
    apply_tuning_defaults(spark)
    return pack_pieces(
        tokenize_with_defaults(sort_by_file_order(docs)),
        SEQUENCE_TOKENS,
        keep_order=True,
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces with their ids."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the stages not yet completed in the work directory, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="a shared folder that keeps each stage's table"
    )
    args = parser.parse_args(arguments)
    for table in run_stages(get_session(), STAGES, args.data_dir, args.work_dir):
        print(f"{table.stage:<14}{table.n_rows:>15,} rows in {table.folder}")


if __name__ == "__main__":
    main()
