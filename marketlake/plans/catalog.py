"""Catalog ingest jobs over the logged catalog lines and the stored catalog in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import catalog as ca
from marketlake.sources.catalog_files import read_catalog_files
from marketlake.sources.tables import read_table


def _upload(spark: SparkSession, root: str) -> ca.CatalogUpload:
    return ca.upload_catalog(read_table(spark, root, "catalog_lines"),
                             read_table(spark, root, "products"),
                             read_table(spark, root, "categories"))


def catalog_line_parse(spark: SparkSession, root: str) -> DataFrame:
    return ca.parse_catalog(read_table(spark, root, "catalog_lines"))


def catalog_line_errors(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).line_errors


def catalog_upload(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).files


def catalog_new_products(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).products


def catalog_new_categories(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).category_rows()


def catalog_new_links(spark: SparkSession, root: str) -> DataFrame:
    return _upload(spark, root).links


def catalog_file_check(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Every line of the catalog file at ``path`` with its message, as an upload to the shop under ``root`` would judge it."""
    lines = ca.validate_catalog(ca.parse_catalog(read_catalog_files(spark, path)), read_table(spark, root, "products"))
    return lines.select("line_no", "name", "error")
