"""Catalog files of any size: the same line numbers however a file is read, and one verdict per file."""

from __future__ import annotations

import os

import pytest

from marketlake.plans.catalog import catalog_file_check
from marketlake.sources.catalog_files import empty_files, read_catalog_files
from marketlake.sources.tables import read_table
from marketlake.streaming import catalog
from marketlake.streaming.catalog import run_catalog_watch

# Made-up upload files, named as people name them.
FILES = {
    "plain.csv": "X,Pen,1\r\nX,Ink,2", "a b+c%41é.csv": "﻿﻿X,Nib,1\n\n", "empty.csv": "", "newline.csv": "\n",
    "mark.csv": "﻿", "set[1]{a}*.csv": "X,Ruler,1", "long.csv": "\n".join(f"Ü|é,Thing {k}{'x' * (k % 50)},{k + 1}" for k in range(5000)),
}


def _write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(FILES[name])


@pytest.mark.parametrize("piece", ["128m", "1k", "37"])
def test_line_numbers_do_not_depend_on_the_pieces(spark, scratch, piece):
    _write(scratch, FILES)
    settings = {"spark.sql.files.maxPartitionBytes": piece, "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    if piece == "37":
        os.remove(os.path.join(scratch, "long.csv"))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = read_catalog_files(spark, scratch).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    lines = {}
    for row in sorted(rows, key=lambda r: (r.file, r.line_no)):
        assert row.line_no == len(lines.setdefault(row.file, []))
        lines[row.file].append(row.line)
    want = {name: text.split("\n") for name, text in FILES.items() if name in os.listdir(scratch)}
    want["mark.csv"] = [""]  # The mark of a file that holds nothing else is dropped at once.
    assert lines == want


def test_a_file_check_reports_every_bad_line(spark, scratch, tiny_dir):
    stored = read_table(spark, tiny_dir, "products").orderBy("id").first().name
    text = f"﻿X,New pen,1\nX,﻿New,2\nbad\nX,{stored},3\nX,NEW PEN,x\nX,new pén,4\n"
    with open(f"{scratch}/upload.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text)
    got = {r.line_no: (r.name, r.error) for r in catalog_file_check(spark, tiny_dir, f"{scratch}/upload.csv").collect()}
    assert got == {
        0: ("New pen", None), 1: ("﻿New", None), 2: (None, "Incorrect number of values on line 2."),
        3: (stored, f"Product {stored} already exists."), 4: ("NEW PEN", "Incorrect price on line 4."),
        5: ("new pén", "Product new pén already exists."), 6: (None, "Incorrect number of values on line 6.")}


def test_each_landed_file_gets_one_verdict_across_a_restart(spark, scratch, tiny_dir):
    shop = [read_table(spark, tiny_dir, name) for name in ("products", "categories", "product_categories")]
    folder, run = f"{scratch}/uploads", (f"{scratch}/out", f"{scratch}/checkpoint")
    _write(folder, ["plain.csv", "empty.csv"])
    first = run_catalog_watch(spark, folder, *shop, *run, max_files_per_trigger=1).collect()
    assert {(r.file, r.accepted) for r in first} == {("plain.csv", True), ("empty.csv", False)}
    _write(folder, ["newline.csv", "long.csv", "set[1]{a}*.csv"])
    with open(f"{folder}/again.csv", "w", encoding="utf-8") as out:
        out.write("X,PEN,1")
    rows = run_catalog_watch(spark, folder, *shop, *run, max_files_per_trigger=2).collect()
    got = {r.file: (r.lines, r.error) for r in rows}
    assert len(rows) == len(got) == 6
    assert got == {"plain.csv": (2, None), "empty.csv": (1, "Incorrect number of values on line 0."),
                   "newline.csv": (2, "Incorrect number of values on line 0."), "long.csv": (5000, None),
                   "set[1]{a}*.csv": (1, None), "again.csv": (1, "Product PEN already exists.")}


def test_one_batch_takes_all_files_that_have_landed(spark, scratch, tiny_dir):
    shop = [read_table(spark, tiny_dir, name) for name in ("products", "categories", "product_categories")]
    folder = f"{scratch}/uploads"
    os.makedirs(folder)
    for k in range(1001):
        with open(f"{folder}/{k}.csv", "w", encoding="utf-8") as out:
            out.write(f"X,Made-up thing {k},1" if k else "")
    files = run_catalog_watch(spark, folder, *shop, f"{scratch}/out", f"{scratch}/checkpoint")
    assert files.where("accepted").count() == 1000 and files.count() == 1001
    assert [x for x in os.listdir(f"{scratch}/out/files") if x.startswith("batch_id=")] == ["batch_id=0"]


def test_empty_files_are_looked_for_once_in_a_run(spark, scratch, tiny_dir, monkeypatch):
    shop = [read_table(spark, tiny_dir, name) for name in ("products", "categories", "product_categories")]
    folder, calls = f"{scratch}/uploads", []
    _write(folder, ["plain.csv", "empty.csv", "newline.csv"])
    monkeypatch.setattr(catalog, "empty_files", lambda *of: calls.append(of) or empty_files(*of))
    files = run_catalog_watch(spark, folder, *shop, f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1)
    assert files.count() == 3 and len(calls) == 1
