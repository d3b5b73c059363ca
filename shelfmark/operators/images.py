"""Content-addressed storage for page images, deduplicated in a folder of Parquet files.

An ``image_uri`` has the form ``<folder>#<sha256>``. The store is append-only, so existing URIs stay
valid, and files with the same name in different folders can't collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, sha2

from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import empty_dataframe

IMAGE_SCHEMA = "sha256 string, image binary"


def build_image_uri(folder: str, image: Column) -> Column:
    """Build the ``image_uri`` an image will have once saved in ``folder``, or null if the image is null."""
    return concat(lit(f"{folder}#"), sha2(image, 256))


def save_images(images: DataFrame, folder: str) -> None:
    """Append each distinct ``image`` not already stored. Files are sorted by digest so lookups skip most Parquet pages."""
    deduplicated = images.select(
        sha2("image", 256).alias("sha256"), "image"
    ).dropDuplicates(["sha256"])
    new_images = deduplicated.join(
        _saved(images.sparkSession, folder), "sha256", "left_anti"
    )
    new_images.sortWithinPartitions("sha256").write.parquet(folder, "append")


def with_images(pages: DataFrame) -> DataFrame:
    """Add the ``image`` for each ``image_uri``, or null if missing. Only the few folder paths are collected to the driver."""
    spark = pages.sparkSession
    uri = col("image_uri")
    folders = (
        pages.select(regexp_extract(uri, r"(?s)\A(.+)#[0-9a-f]{64}\z", 1))
        .distinct()
        .collect()
    )
    images_per_folder = (
        _saved(spark, folder).select(concat(lit(f"{folder}#"), "sha256"), "image")
        for (folder,) in folders
        if folder
    )
    images = reduce(
        DataFrame.union,
        images_per_folder,
        empty_dataframe(spark, "image_uri string, image binary"),
    )
    return pages.join(images.hint("merge"), "image_uri", "left").select(
        *pages.columns, "image"
    )


def read_image(spark: SparkSession, image_uri: str) -> bytes:
    """Read the bytes of a single image for display next to a cited source."""
    folder, _, digest = image_uri.rpartition("#")
    row = _saved(spark, folder).filter(col("sha256") == digest).first()
    if row is None:
        raise FileNotFoundError(f"There is no image {image_uri}.")
    return bytes(row["image"])


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(IMAGE_SCHEMA).parquet(folder)
        if Location(spark, folder).exists()
        else empty_dataframe(spark, IMAGE_SCHEMA)
    )
