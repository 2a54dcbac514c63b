"""Texts of very many lines, and near copies among texts that share common passages. All texts are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import near_duplicates, shared_blocks


def test_a_text_of_many_lines_loses_its_repeats_in_seconds(spark):
    own = [f"line {k} of a very long report\n" for k in range(50_000)]
    shared = [f"a passage of more than ten words that two texts have, part {k}\n" for k in range(20_000)]
    later = "".join(x for pair in zip(own, shared + ["\n"] * 30_000, strict=True) for x in pair)
    frame = spark.createDataFrame([(1, "".join(shared)), (2, later)], "doc_id long, text string")
    began = time.monotonic()
    found = {row["doc_id"]: row["text"] for row in shared_blocks.delete_repeated_blocks(frame).collect()}
    assert time.monotonic() - began < 60
    # The shared lines stand alone between others, each a passage of its own.
    assert found[1] == "".join(shared)
    assert found[2] == "".join(own[k] + ("" if k < 20_000 else "\n") for k in range(50_000))


@pytest.mark.parametrize("ordered", [True, False])
def test_near_copies_among_common_passages(spark, monkeypatch, ordered):
    if not ordered:
        monkeypatch.setattr(near_duplicates, "_common_cells", lambda *_: np.zeros(1 << near_duplicates._CELL_BITS, bool))
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(3000)]
    common = " ".join(draw.choices(vocabulary, k=60))
    texts = []
    for k in range(60):
        own = draw.choices(vocabulary, k=draw.choice((25, 60, 150)))
        texts.append(" ".join([*own[:20], common, *own[20:]]))
        for changes in range(k % 4):
            copy = texts[-1].split()
            for _ in range(1 + 2 * changes):
                copy[draw.randrange(len(copy))] = f"x{k}"
            texts.append(" ".join(copy[: len(copy) - draw.choice((0, 0, 8, 20))]))
    sets = [{tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in map(str.split, texts)]
    label = list(range(len(sets)))

    def root(k: int) -> int:
        return k if label[k] == k else root(label[k])

    links = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                links += 1
                low, high = sorted((root(i), root(j)))
                label[high] = low
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in near_duplicates.group_near_duplicates(frame).collect()}
    assert found == {k: root(k) for k in range(len(texts))} and links > 20


def test_common_shingles_are_counted_in_all_documents(spark):
    # Each text comes nine times, one more than a range of hashes may have and not be common.
    texts = spark.range(30_006).select(F.concat(F.lit("one two three four g"), F.expr("id div 9")).alias("text"))
    shingles = near_duplicates._sets(pa.array([f"one two three four g{k}" for k in range(3334)]))[0]
    want = np.unique(shingles >> np.uint64(64 - near_duplicates._CELL_BITS))
    assert np.flatnonzero(near_duplicates._common_cells(texts, 30_006)).tolist() == want.tolist()


def test_texts_that_merely_share_a_long_passage_are_not_compared(spark):
    passage = " ".join(f"shared{k}" for k in range(312))
    texts = [f"{passage} " + " ".join(f"own{k}x{i}" for i in range(88)) for k in range(20)]
    copy = texts[0].replace("own0x50", "other")
    points = near_duplicates._points(spark.createDataFrame([(x,) for x in [*texts, copy]], "text string")).localCheckpoint()
    family = points.select(F.lit(1).alias("family"), "set_id")
    unconnected = spark.createDataFrame([], "node long, component long")
    pairs = near_duplicates._unconnected_pairs(family, points, unconnected).collect()
    want = near_duplicates._sets(pa.array([texts[0], copy]))[2].view(np.int64).tolist()
    assert [sorted(row) for row in pairs] == [sorted(want)]
