"""Read raw files from a landing directory as rows of ``path, modification_time, length, content``.

Batch and streaming reads use Spark's ``binaryFile`` source, which skips empty files and names starting with
a dot or an underscore. Every input file must be accounted for, so those are listed separately on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count_if, lit, substr
from pyspark.sql.streaming import DataStreamReader

from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import checkpoint_with_metrics, spread
from shelfmark.sources.filesystem import Location, resolve_filesystem_in_task

# Default subdirectory of the landing directory for page images generated by builds.
IMAGE_FOLDER = "parsed_images"

# Paths that Spark's file sources treat as hidden, or can't open because they contain a colon.
HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)|:"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_LISTING_SCHEMA = (
    "path string, modification_time timestamp, length bigint, is_folder boolean"
)


def read_files(
    spark: SparkSession, source: DataFrame | str, image_folder: str | None = None
) -> DataFrame:
    """Read all files in a directory recursively, or return ``source`` unchanged if it is a DataFrame.

    Paths are relative to the directory. ``IMAGE_FOLDER`` and ``image_folder`` are excluded because
    generated page images are not source documents.
    """
    if not isinstance(source, str):
        return source
    files = add_file_content(list_empty_and_hidden_files(spark, source), source).union(
        read_visible_files(spark, spark.read, source)
    )
    return files.filter(is_document(spark, source, image_folder))


def list_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """List file metadata like ``read_files``, but omit ``content`` and do not open any files."""
    if not isinstance(source, str):
        return source.drop("content")
    files = list_empty_and_hidden_files(spark, source).union(
        read_visible_files(spark, spark.read, source).drop("content")
    )
    return files.filter(is_document(spark, source))


def is_document(
    spark: SparkSession, folder: str, image_folder: str | None = None
) -> Column:
    """Return a predicate that is true when ``path`` is outside the page image directories."""
    root = Location(spark, folder).qualified()
    path = col("path")
    image_prefix = (
        Location(spark, image_folder).qualified().removeprefix(f"{root}/")
        if image_folder
        else IMAGE_FOLDER
    )
    return ~path.startswith(f"{IMAGE_FOLDER}/") & ~path.startswith(f"{image_prefix}/")


def read_visible_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read non-empty, non-hidden files in batch or streaming mode. Files deleted after listing are skipped."""
    root = Location(spark, folder)
    reader = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
    )
    relative_path = substr("path", lit(len(root.qualified().rstrip("/")) + 2)).alias(
        "path"
    )
    files = reader.load(root.pattern()).withColumnRenamed(
        "modificationTime", "modification_time"
    )
    return files.withColumn("path", relative_path).filter(
        (col("length") > 0) & ~col("path").rlike(HIDDEN_PATH_PATTERN)
    )


def list_empty_and_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """List empty and hidden files without ``content``. Directories at the same depth are listed in parallel."""
    if not (root := Location(spark, folder)).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    root_uri = root.uri()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_filesystem_in_task(root_uri)
        for subfolder in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            entries = [
                entry
                for entry in fs.get_file_info(
                    FileSelector(f"{root_path}/{subfolder}", allow_not_found=True)
                )
                if entry.type == FileType.Directory
                or (
                    entry.is_file
                    and (
                        entry.size == 0
                        or re.search(HIDDEN_PATH_PATTERN, entry.path[len(root_path) :])
                    )
                )
            ]
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [entry.path[len(root_path) + 1 :] for entry in entries],
                        pa.string(),
                    ),
                    "modification_time": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                    ),
                    "length": pa.array([entry.size for entry in entries], pa.int64()),
                    "is_folder": pa.array(
                        [not entry.is_file for entry in entries], pa.bool_()
                    ),
                }
            )

    files_by_depth = []
    folders = spark.sql("SELECT '' AS path")
    n_folders = 1
    while n_folders:
        listing_df = spread(folders, n_folders, "path").mapInArrow(
            list_entries, FILE_LISTING_SCHEMA
        )
        listing_df, metrics = checkpoint_with_metrics(
            listing_df, n_folders=count_if("is_folder")
        )
        files_by_depth.append(listing_df.filter("NOT is_folder").drop("is_folder"))
        folders = listing_df.filter("is_folder").select("path")
        n_folders = metrics["n_folders"]
    return reduce(DataFrame.union, files_by_depth)


def add_file_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column with each file's bytes, or null if the file was deleted after listing."""
    root_uri = Location(listing_df.sparkSession, folder).uri()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_filesystem_in_task(root_uri)
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                yield batch.slice(i, 1).append_column(
                    "content", pa.array([_content(fs, root_path, path)], pa.binary())
                )

    return listing_df.mapInArrow(read_contents, TABLE_SCHEMAS["landing_files"])


def _content(fs: FileSystem, folder: str, path: str) -> bytes | None:
    try:
        with fs.open_input_file(f"{folder}/{path}") as file:
            return file.read()
    except FileNotFoundError:
        return None
