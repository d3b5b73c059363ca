"""Queries on raw files and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, length, sha2

from shelfmark.models.dry_run import illustrated_layout
from shelfmark.models.hosted import HostedLayoutParser
from shelfmark.operators import images, landing, web
from shelfmark.plans import documents, screening
from shelfmark.session import create_scratch_database, new_scratch_folder
from shelfmark.sources.files import list_files
from shelfmark.sources.tables import load, load_repartitioned


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file's folder, name, extension, size and modification time without opening it."""
    return landing.describe_paths(
        list_files(spark, load(spark, data_dir, "landing_files"))
    )


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's type and checksum, and quarantine files that can't be parsed."""
    database = create_scratch_database(spark)
    files = load(spark, data_dir, "landing_files")
    return screening.screen_files(
        spark, files, f"{database}.files_readable", f"{database}.files_quarantined"
    )


def extract_file_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page from PDF and text files, numbering pages from 1 per file."""
    table = f"{create_scratch_database(spark)}.file_pages"
    documents.save_pages(
        spark, load_repartitioned(spark, data_dir, "landing_files"), table
    )
    return spark.table(table)


def parse_layout_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files into JSON pages and typed elements with the configured ``layout`` model, falling back to rules."""
    database = create_scratch_database(spark)
    model = HostedLayoutParser.configured(spark, "layout")
    files = load_repartitioned(spark, data_dir, "landing_files")
    documents.save_layouts(
        spark, files, f"{database}.docs_parsed", f"{database}.page_images", model
    )
    return spark.table(f"{database}.docs_parsed")


def save_page_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save page images from a layout dry run and return each page with its image's size and checksum."""
    table = f"{create_scratch_database(spark)}.docs_parsed"
    files = load_repartitioned(spark, data_dir, "landing_files")
    documents.save_parsed_documents(
        spark, files, table, new_scratch_folder(spark, "images"), illustrated_layout
    )
    layout = from_json(
        "parsed_content",
        "document struct<pages:array<struct<id:int,image_uri:string>>>",
    )
    pages = (
        spark.table(table)
        .select("path", inline(layout["document"]["pages"]))
        .withColumnRenamed("id", "page_id")
    )
    return images.with_images(pages).select(
        *pages.columns,
        length("image").cast("bigint").alias("n_bytes"),
        sha2("image", 256).alias("sha256"),
    )


def parse_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's titles, headings, paragraphs, tables and captions in document order."""
    return web.explode_elements(load_repartitioned(spark, data_dir, "pages"))
