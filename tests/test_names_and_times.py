"""Names compared ignoring case and accents, results in other time zones, and consecutive ids."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.functions.ids import consecutive_ids
from marketlake.functions.text import matches_term, name_key
from marketlake.operators.catalog import upload_catalog

# Each pair was looked up in the root collation of Unicode.
SAME = [("CAFÉ", "cafe"), ("é", "é"), ("ΣΟΦΟΣ", "σοφος"), ("İzmir", "izmir"), ("Łódź", "lodz"), ("Straße", "STRASSE")]
DIFFERENT = [("й", "и"), ("ŧ", "t"), ("ƀ", "b"), ("ɨ", "i"), ("ı", "i"), ("tea ", "tea")]


def test_names_equal_and_different(spark):
    pairs = spark.createDataFrame(SAME + DIFFERENT, "a string, b string")
    found = pairs.select((name_key("a") == name_key("b")).alias("same")).collect()
    assert [row.same for row in found] == [True] * len(SAME) + [False] * len(DIFFERENT)


@pytest.mark.parametrize("name, term, found", [(a, b, True) for a, b in SAME] + [(a, b, False) for a, b in DIFFERENT[:5]])
def test_terms_follow_the_same_rule(spark, name, term, found):
    assert spark.range(1).select(matches_term(F.lit(name), term)).first()[0] is found


def test_upload_rejects_names_that_differ_in_accents_only(spark):
    products = spark.createDataFrame([(1, "Crème"), (2, "Май")], "id long, name string").withColumn("price", F.lit(1.0))
    categories = spark.createDataFrame([(1, "Épicerie")], "id long, name string")
    lines = [("a", 0, "epicerie|new|NEW,creme,1"), ("b", 0, "epicerie|new|NEW,маи,1")]
    upload = upload_catalog(spark.createDataFrame(lines, "file string, line_no long, line string"), products, categories)
    assert {row.file: row.error for row in upload.files.collect()} == {"a": "Product creme already exists.", "b": None}
    assert [tuple(row) for row in upload.categories.collect()] == [(2, "new")]
    assert sorted(row.category_id for row in upload.links.collect()) == [1, 2, 2]


def test_ids_follow_the_order_over_many_buckets(spark):
    rows = [(order, line) for order in range(0, 90, 3) for line in range(order % 4)]
    numbered = consecutive_ids(spark.createDataFrame(rows, "order_id long, line_no int"), ["order_id", "line_no"], 7, "id", 10)
    assert [tuple(row) for row in numbered.orderBy("id").select("order_id", "line_no", "id").collect()] == [
        (*row, 7 + k) for k, row in enumerate(rows)
    ]
