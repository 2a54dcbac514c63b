"""Ranked search against plain Python over all pairs of item and document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(documents: list[tuple], items: list[tuple]) -> set[tuple]:
    """Every item's best documents, by the formula for each pair."""
    counted = [(k, Counter(terms(x))) for k, x in documents]
    counted = [(k, x, x.total()) for k, x in counted if x]
    number, length = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, x, _ in counted for t in x)
    out = set()
    for item, text in items:
        scores = []
        for k, own, n in counted:
            m = 75 + 25 * n * number // length
            weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t])
            if score > 0:
                scores.append((-score, k))
        out |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:20], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    vocabulary = [f"{a}{b}{c}" for a in ("Ba", "ko", "é") for b in ("n", "rt", "7") for c in ("", "s", "vel", "x")]
    documents = [(k, " ".join(draw.choices(vocabulary, range(1, 37), k=draw.choice((2, 30, 300))))) for k in range(300)]
    documents += [(300 + k, documents[5][1]) for k in range(30)]  # more copies than an item returns
    documents += [(400, None), (401, ""), (402, " -\n"), (403, "ban " * 5000), (404, "alone")]
    items = [(k, " ".join(draw.choices(vocabulary, k=12))) for k in range(8)]
    return documents, [*items, (8, documents[5][1]), (9, None), (10, "absent"), (11, "alone alone"), (12, "?!")]


@pytest.mark.parametrize(("grid", "block"), [(8192, 200_000), (50, 9)])
def test_finds_what_all_pairs_give(spark, rows, monkeypatch, grid, block):
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    documents, items = rows
    frame = spark.createDataFrame([(*x, "clash") for x in documents], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.search_documents(frame, asked).collect()
    assert len(found) == len({x[:2] for x in found}) and set(map(tuple, found)) == plain(documents, items)


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string")
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0


def test_a_grid_gives_the_sums_of_its_rows():
    draw = np.random.default_rng(5)
    cells = draw.integers(1, 1000, (37, 210)) * (draw.random((37, 210)) < 0.2)
    row, column = np.nonzero(cells)
    grid = lexical_search.build_grid(row, column, cells[row, column])
    rows, times = np.array([0, 7, 36]), np.array([1, 3, 2])
    sums = times @ cells[rows]
    columns, scores = lexical_search.search_grid(grid, rows, times, 1)
    assert (sums[columns] == scores).all()
    assert sorted(scores)[::-1][:20] == sorted(sums)[::-1][:20]
