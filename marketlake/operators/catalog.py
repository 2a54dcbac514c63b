"""Catalog ingest: validate uploaded catalog files whole and turn accepted lines into products,
categories and product-category links.

A catalog file is plain text, one product per line: ``cat1|cat2|...,name,price``. There is no
header, quoting or trimming of names, so lines are split on every comma and the first field on
every pipe. Line 0 may open with a byte-order mark, which is dropped.

Each line gets its own verdict (first failing check wins); a file is accepted only when none of
its lines fails, and its verdict is the message of its lowest-numbered failing line. Name checks
compare names ignoring case and accents against the stored products and against every earlier
line in (file, line_no) order, whether or not that earlier line's file is accepted, so no two
uploaded products can ever share a name.

New ids are dense and follow (file, line_no) order; they are assigned without a global sort
(see :mod:`marketlake.functions.ids`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.checks import first_failure, trimmed
from marketlake.functions.ids import consecutive_ids
from marketlake.functions.joins import left_join_nonnull
from marketlake.functions.text import name_key
from marketlake.session import saved

BOM = "\ufeff"
# A decimal number, optionally signed, with an optional exponent; no digit separators.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
PRICE_LIMIT = 10 ** 14
PRICE_TYPE = "decimal(38,4)"


def _strip_bom(line: Column, line_no: Column) -> Column:
    return F.when((line_no == 0) & line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)


def parse_catalog(lines: DataFrame) -> DataFrame:
    """(file, line_no, n_fields, categories, name, price_text) for every raw catalog line."""
    text = _strip_bom(F.col("line"), F.col("line_no"))
    fields = F.split(text, ",", -1)
    return (lines.select("file", "line_no", fields.alias("_f"))
            .select("file", "line_no",
                    F.size("_f").cast("int").alias("n_fields"),
                    F.split(F.get("_f", 0), r"\|", -1).alias("categories"),
                    F.get("_f", 1).alias("name"),
                    F.get("_f", 2).alias("price_text")))


def parse_price(price_text: Column) -> Column:
    """The price rounded to 4 places, or null when the text is not a valid price."""
    text = trimmed(price_text)
    value = text.try_cast(PRICE_TYPE)
    ok = (F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False)) & value.isNotNull()
          & (value > F.lit(0)) & (value < F.lit(PRICE_LIMIT)))
    return F.when(ok, value)


def validate_catalog(parsed: DataFrame, products: DataFrame, taken_names: DataFrame | None = None) -> DataFrame:
    """Each parsed line plus ``price`` and ``error`` (null when the line passes).

    Checks in order: three fields; a price above 0 and below 10^14 after rounding to 4 places;
    a name not already stored and not used by an earlier line, ignoring case and accents.
    ``taken_names`` (a ``name`` column) replaces the stored product names when given, for
    example to add the names of lines seen by earlier uploads.
    """
    keyed = parsed.withColumn("_key", name_key("name"))
    names = taken_names if taken_names is not None else products.select("name")
    stored = names.select(name_key("name").alias("_key")).distinct()
    first_use = (keyed.where(F.col("_key").isNotNull())
                 .groupBy("_key").agg(F.min(F.struct("file", "line_no")).alias("_first")))
    stored_flag = stored.withColumn("_stored", F.lit(True))
    joined = left_join_nonnull(left_join_nonnull(keyed, first_use, "_key"), stored_flag, "_key")
    repeated = F.struct("file", "line_no") > F.col("_first")
    taken = F.coalesce(F.col("_stored"), F.lit(False)) | F.coalesce(repeated, F.lit(False))
    price = parse_price(F.col("price_text"))
    line = F.col("line_no").cast("string")
    error = first_failure([
        (F.col("n_fields") != 3, F.concat(F.lit("Incorrect number of values on line "), line, F.lit("."))),
        (price.isNull(), F.concat(F.lit("Incorrect price on line "), line, F.lit("."))),
        (taken, F.concat(F.lit("Product "), F.col("name"), F.lit(" already exists."))),
    ])
    return joined.select(*parsed.columns, price.alias("price"), error.alias("error"))


def catalog_line_errors(validated: DataFrame) -> DataFrame:
    return validated.select("file", "line_no", "error")


def gate_files(validated: DataFrame) -> DataFrame:
    """One verdict per file: its line count and the message of its lowest failing line."""
    return (validated.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min(F.when(F.col("error").isNotNull(), F.struct("line_no", "error"))).alias("_bad"))
            .select("file", "lines", F.col("_bad.error").isNull().alias("accepted"),
                    F.col("_bad.error").alias("error"))
            .withColumn("new_products", F.when(F.col("accepted"), F.col("lines")).otherwise(F.lit(0))
                        .cast("bigint")))


def accepted_lines(validated: DataFrame, verdicts: DataFrame) -> DataFrame:
    ok = verdicts.where(F.col("accepted")).select("file")
    return validated.join(ok, "file", "left_semi")


def _next_id(table: DataFrame) -> Column:
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)


def new_products(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """(id, file, line_no, name, price) for every accepted line, ids in (file, line_no) order."""
    rows = accepted.select("file", "line_no", "name", F.col("price").cast("double").alias("price"))
    return consecutive_ids(rows, ["file", "line_no"], _next_id(products), "id").select(
        "id", "file", "line_no", "name", "price")


def _listed_categories(accepted: DataFrame) -> DataFrame:
    return accepted.select("file", "line_no", F.posexplode("categories").alias("position", "category")) \
        .withColumn("position", F.col("position").cast("int")).withColumn("_key", name_key("category"))


def new_categories(accepted: DataFrame, categories: DataFrame) -> DataFrame:
    """(id, name): listed names not stored yet, one per name ignoring case and accents,
    spelled and numbered by first occurrence in (file, line_no, position) order."""
    listed = _listed_categories(accepted)
    stored = categories.select(name_key("name").alias("_key"))
    fresh = listed.join(stored, "_key", "left_anti")
    first = (fresh.groupBy("_key")
             .agg(F.min(F.struct("file", "line_no", "position", "category")).alias("_f"))
             .select("_f.file", "_f.line_no", "_f.position", F.col("_f.category").alias("name")))
    numbered = consecutive_ids(first, ["file", "line_no", "position"], _next_id(categories), "id")
    return numbered.select("id", "name", name_key("name").alias("_key"))


def new_links(accepted: DataFrame, categories: DataFrame, products_added: DataFrame,
              categories_added: DataFrame) -> DataFrame:
    """(file, line_no, position, product_id, category_id) for every listed category name."""
    listed = _listed_categories(accepted)
    stored = (categories.groupBy(name_key("name").alias("_key"))
              .agg(F.min("id").alias("_stored_id")))
    added = categories_added.select("_key", F.col("id").alias("_new_id"))
    products_ids = products_added.select("file", "line_no", F.col("id").alias("product_id"))
    return (listed.join(stored, "_key", "left").join(added, "_key", "left")
            .join(products_ids, ["file", "line_no"], "inner")
            .select("file", "line_no", "position", "product_id",
                    F.coalesce("_stored_id", "_new_id").alias("category_id")))


class CatalogUpload:
    """Everything one upload produces: verdicts and the rows to append to each table.

    Each result is planned when it is first asked for. The judged lines are written once for all that
    need more than a look at them.
    """

    def __init__(self, lines: DataFrame, products: DataFrame, categories: DataFrame,
                 taken_names: DataFrame | None = None) -> None:
        self._validated = validate_catalog(parse_catalog(lines), products, taken_names)
        self._stored_products, self._stored_categories = products, categories

    @property
    def line_errors(self) -> DataFrame:
        return catalog_line_errors(self._validated)

    @cached_property
    def _judged(self) -> DataFrame:
        return saved(self._validated, "catalog-lines")

    @cached_property
    def files(self) -> DataFrame:
        return gate_files(self._judged)

    @cached_property
    def _accepted(self) -> DataFrame:
        return accepted_lines(self._judged, self.files)

    @cached_property
    def products(self) -> DataFrame:
        return new_products(self._accepted, self._stored_products)

    @cached_property
    def _categories(self) -> DataFrame:
        return new_categories(self._accepted, self._stored_categories)

    @property
    def categories(self) -> DataFrame:
        return self._categories.drop("_key")

    @cached_property
    def links(self) -> DataFrame:
        return new_links(self._accepted, self._stored_categories, self.products, self._categories)

    def product_rows(self) -> DataFrame:
        return self.products.select("id", "name", "price")

    def category_rows(self) -> DataFrame:
        return self.categories.select("id", "name")

    def link_rows(self, product_categories: DataFrame) -> DataFrame:
        """New bridge rows with ids after the stored ones, in (file, line_no, position) order."""
        return consecutive_ids(self.links, ["file", "line_no", "position"],
                               _next_id(product_categories), "id").select("id", "product_id", "category_id")


def upload_catalog(lines: DataFrame, products: DataFrame, categories: DataFrame,
                   taken_names: DataFrame | None = None) -> CatalogUpload:
    """Validate raw catalog lines and derive every row an accepted upload adds."""
    return CatalogUpload(lines, products, categories, taken_names)
