"""Catalog ingest against a plain-Python version of its rules, and hand-made upload files."""

from __future__ import annotations

import os

import duckdb
import pytest

from marketlake.operators.catalog import parse_catalog, upload_catalog
from marketlake.plans import catalog as jobs
from marketlake.plans.commits import commit_catalog_upload
from marketlake.sources.catalog_files import read_catalog_files
from tests.catalog_reference import upload


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_upload_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    lines = duckdb.sql(f"select file, line_no, line from '{root}/catalog_lines.parquet'").fetchall()
    products = duckdb.sql(f"select id, name from '{root}/products.parquet'").fetchall()
    categories = duckdb.sql(f"select id, name from '{root}/categories.parquet'").fetchall()
    errors, verdicts, new_products, new_categories, links = upload(lines, products, categories)
    got_errors = {(r.file, r.line_no): r.error for r in jobs.catalog_line_errors(spark, root).collect()}
    assert got_errors == errors
    got_files = {r.file: (r.lines, r.accepted, r.error, r.new_products) for r in jobs.catalog_upload(spark, root).collect()}
    assert got_files == verdicts
    got_products = sorted(tuple(r) for r in jobs.catalog_new_products(spark, root).collect())
    assert got_products == sorted(new_products)
    assert sorted(tuple(r) for r in jobs.catalog_new_categories(spark, root).collect()) == sorted(new_categories)
    assert sorted(tuple(r) for r in jobs.catalog_new_links(spark, root).collect()) == sorted(links)


def test_parse_keeps_fields_as_written(spark, small_dir):
    rows = jobs.catalog_line_parse(spark, small_dir).collect()
    for r in rows:
        assert r.n_fields >= 1
        if r.n_fields < 3:
            assert r.price_text is None
        if r.n_fields < 2:
            assert r.name is None


GOLDEN_PRODUCTS = [(1, "Green Tea", 3.5), (2, "Coffee", 7.25), (3, "Bread", 1.5), (4, "Tea Cake", 4.0),
                   (5, "Hammer", 12.0)]
GOLDEN_CATEGORIES = [(1, "Drinks"), (2, "Tea"), (3, "bakery"), (4, "Sweets"), (5, "Tools"), (6, "Empty")]

# Each case is one uploaded file's text and the expected verdict (None: accepted).
FILE_CASES = [
    ("X,Pen,1\r\nX,Ink,2", None),
    ("﻿X,Pen,1e1", None),
    ("drinks,Cola,2", None),
    ("X|X,Pen,1", None),
    (",Pen,1", None),
    ("X,Pen, 3.5 \r", None),
    ("X,Pen,1\n", "Incorrect number of values on line 1."),
    ("", "Incorrect number of values on line 0."),
    ('X,"Pen, red",1', "Incorrect number of values on line 0."),
    ("X,Pen,0", "Incorrect price on line 0."),
    ("X,Pen,-1", "Incorrect price on line 0."),
    ("X,Pen,abc", "Incorrect price on line 0."),
    ("X,Pen,nan", "Incorrect price on line 0."),
    ("X,Pen,inf", "Incorrect price on line 0."),
    ("X,Pen,1_000", "Incorrect price on line 0."),
    ("X,Pen,0.00001", "Incorrect price on line 0."),
    ("X,Coffee,0", "Incorrect price on line 0."),
    ("X,COFFEE,1\nbad", "Product COFFEE already exists."),
    ("X,Pen,1\nX,Pen,2", "Product Pen already exists."),
    ("X,gréén téa,1", "Product gréén téa already exists."),
]


def _golden(spark):
    products = spark.createDataFrame(GOLDEN_PRODUCTS, "id bigint, name string, price double")
    categories = spark.createDataFrame(GOLDEN_CATEGORIES, "id bigint, name string")
    return products, categories


@pytest.mark.parametrize("text,expected", FILE_CASES)
def test_single_file_verdicts(spark, text, expected):
    products, categories = _golden(spark)
    lines = [("upload.csv", i, line) for i, line in enumerate(text.split("\n"))]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    result = upload_catalog(df, products, categories)
    (verdict,) = result.files.collect()
    assert verdict.error == expected
    assert verdict.accepted == (expected is None)


def test_accepted_file_rows(spark):
    products, categories = _golden(spark)
    df = spark.createDataFrame([("a.csv", 0, "﻿drinks|New|NEW,Cola,2"), ("a.csv", 1, "X|x,Pen,1e1"),
                                ("b.csv", 0, "X,Cola,1")],
                               "file string, line_no bigint, line string")
    result = upload_catalog(df, products, categories)
    assert {r.file: r.error for r in result.files.collect()} == {"a.csv": None,
                                                                 "b.csv": "Product Cola already exists."}
    assert sorted(tuple(r) for r in result.product_rows().collect()) == [(6, "Cola", 2.0), (7, "Pen", 10.0)]
    assert sorted(tuple(r) for r in result.category_rows().collect()) == [(7, "New"), (8, "X")]
    assert sorted((r.product_id, r.category_id) for r in result.links.collect()) == [
        (6, 1), (6, 7), (6, 7), (7, 8), (7, 8)]
    parsed = parse_catalog(df).where("line_no = 0 and file = 'a.csv'").first()
    assert parsed.categories == ["drinks", "New", "NEW"]


def test_files_from_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for name, text in [("good.csv", "X,Pen,1\r\nY,Ink,2"), ("empty.csv", ""), ("trailing.csv", "X,Nib,1\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    products, categories = _golden(spark)
    verdicts = {r.file: r.error for r in upload_catalog(read_catalog_files(spark, folder), products,
                                                         categories).files.collect()}
    assert verdicts == {"good.csv": None, "empty.csv": "Incorrect number of values on line 0.",
                        "trailing.csv": "Incorrect number of values on line 1."}
    with pytest.raises(FileNotFoundError):
        read_catalog_files(spark, os.path.join(scratch, "none"), pattern="*.csv")


def test_commit_changes_only_accepted_files(spark, small_dir, scratch):
    commit_catalog_upload(spark, small_dir, scratch)
    before = spark.read.parquet(f"{small_dir}/products.parquet")
    after = spark.read.parquet(f"{scratch}/products.parquet")
    added = jobs.catalog_new_products(spark, small_dir).count()
    assert after.count() == before.count() + added
    assert before.exceptAll(after).count() == 0
    rejected = [r.file for r in jobs.catalog_upload(spark, small_dir).collect() if not r.accepted]
    rejected_names = duckdb.sql(
        f"select split_part(line, ',', 2) from '{small_dir}/catalog_lines.parquet' "
        f"where file in ({','.join(repr(f) for f in rejected)})").fetchall()
    stored = {r.name for r in before.collect()}
    new_names = {r.name for r in after.collect()} - stored
    assert not ({n for (n,) in rejected_names} & new_names)
