"""Document quality from two views that teach each other: the words, and the page around them.

The text view is a logistic regression over the presence of the most telling words, the page view
one over layout, language and source. Both start from the labelled documents. In each round, each
view labels the unlabelled documents that it is sure of, for the other to train on. Held-out labels
then calibrate each view, and the calibrated log-odds add up, as views that err independently do.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables, words
from marketlake.llm.piece_cache import binary_rows

#: Bounds of the training sample: documents with labels, and without. All documents are scored.
LABELLED = 8_000
UNLABELLED = 6_000
ROUNDS = 3
SURE = 0.98
WORD_CELLS = 1 << 18
TELLING_WORDS = 512
SOURCE_CELLS = 32
LANGUAGE_CELLS = 8
TARGETS = "low_quality", "toxic"

_LAYOUT = {
    "upper": words.byte_set((0x41, 0x5A)),
    "digit": words.byte_set((0x30, 0x39)),
    "mark": words.byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "line": words.byte_set((0x0A, 0x0A)),
    "wide": words.byte_set((0x80, 0xFF)),
}


class Model(NamedTuple):
    """For one target: word weights by cell, page weights, and how to calibrate and add the views."""

    word_weights: np.ndarray
    page_mean: np.ndarray
    page_scale: np.ndarray
    page_weights: np.ndarray
    text_line: np.ndarray
    page_line: np.ndarray
    prior: float


def word_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of all texts, the row of each, and each text's share of words that
    repeat the one before."""
    found = words.words_of(texts, words.ALPHANUMERIC)
    both = np.unique(found.row * WORD_CELLS + (found.hashes >> np.uint64(40)).astype(np.int64) % WORD_CELLS)
    cells, row = both % WORD_CELLS, both // WORD_CELLS
    again = found.row[1:][(found.hashes[1:] == found.hashes[:-1]) & (found.row[1:] == found.row[:-1])]
    return cells, row, np.bincount(again, minlength=len(texts)) / np.maximum(np.diff(found.first), 1)


def page_features(texts: pa.Array, language: pa.Array, source: pa.Array, repeats: np.ndarray) -> np.ndarray:
    """A row of numbers for each document: size, shares of kinds of characters, language and source.

    Shares count up to a tenth, where they are already far from ordinary prose.
    """
    data, bounds = words.text_bytes(texts)
    size = np.diff(bounds)
    shares = [np.diff(np.concatenate(([0], np.cumsum(x[data], dtype=np.int64)))[bounds]) / np.maximum(size, 1) for x in _LAYOUT.values()]
    out = np.zeros((len(texts), len(shares) + 2 + LANGUAGE_CELLS + SOURCE_CELLS), np.float32)
    out[:, : len(shares) + 2] = np.stack([*(np.minimum(10 * x, 1) for x in [*shares, repeats]), np.log1p(size)], axis=1)
    at = len(shares) + 2
    for values, cells in ((language, LANGUAGE_CELLS), (source, SOURCE_CELLS)):
        values = values.dictionary_encode()
        cell = np.array([zlib.crc32(str(x).encode()) % cells for x in values.dictionary.to_pylist()] + [0])
        out[np.arange(len(texts)), at + cell[values.indices.fill_null(len(cell) - 1).to_numpy(zero_copy_only=False)]] = 1
        at += cells
    return out


def _fit(features: np.ndarray, target: np.ndarray, penalty: float, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)]).astype(np.float32)
    target = target.astype(np.float32)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(8):  # the largest eigenvalue bounds the step
        probe = x.T @ (x @ probe)
        largest = float(np.linalg.norm(probe))
        probe /= max(largest, 1e-9)
    rate = 1 / (largest / (4 * len(x)) * 1.1 + penalty + 1e-9)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (_chance(x @ ahead) - target) / np.float32(len(x)) + shrink * ahead
        after = ahead - np.float32(rate) * slope
        ahead = after + np.float32(step / (step + 3)) * (after - weights)
        weights = after
    return weights


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _telling(present: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """The word cells whose presence differs most between the classes, by a chi-square score."""
    yes = np.bincount(np.concatenate([c for c, t in zip(present, target, strict=True) if t] or [[]]).astype(int), minlength=WORD_CELLS)
    no = np.bincount(np.concatenate([c for c, t in zip(present, target, strict=True) if not t] or [[]]).astype(int), minlength=WORD_CELLS)
    all_yes, all_no = max(target.sum(), 1), max((1 - target).sum(), 1)
    seen = yes + no
    expected = seen * all_yes / (all_yes + all_no)
    score = np.where(seen >= 5, (yes - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    return np.sort(np.argsort(-score, kind="stable")[:TELLING_WORDS])


def _presence(present: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    place = np.full(WORD_CELLS, -1)
    place[cells] = np.arange(len(cells))
    out = np.zeros((len(present), len(cells)), np.float32)
    for row, own in enumerate(present):
        at = place[own]
        out[row, at[at >= 0]] = 1
    return out


def train(present: list[np.ndarray], page: np.ndarray, target: np.ndarray) -> Model:
    """Co-train the two views for one target: 1, 0, or -1 where there is no label.

    Every fifth labelled document is held out to calibrate the views.
    """
    known = np.flatnonzero(target >= 0)
    held, start = known[::5], np.setdiff1d(known, known[::5])
    if not len(start):
        start = known
    mean, scale = page[known].mean(axis=0), page.std(axis=0) + 1e-3
    cells = _telling([present[k] for k in start], target[start])
    views = [_presence(present, cells), (page - mean) / scale]
    penalty = [1e-4, 1e-3]
    labels = [np.where(np.isin(np.arange(len(target)), start), target, -1) for _ in views]
    open_rows = np.flatnonzero(target < 0)
    for turn in range(ROUNDS + 1):
        weights = [_fit(x[y >= 0], y[y >= 0], p) for x, y, p in zip(views, labels, penalty, strict=True)]
        if turn == ROUNDS:
            break
        sure = [_chance(x[open_rows] @ w[:-1] + w[-1]) for x, w in zip(views, weights, strict=True)]
        for pupil, chance in ((1, sure[0]), (0, sure[1])):
            taught = open_rows[np.maximum(chance, 1 - chance) >= SURE]
            labels[pupil][taught] = (chance >= 0.5)[np.maximum(chance, 1 - chance) >= SURE]
    lines = [_fit((x[held] @ w[:-1] + w[-1])[:, None], target[held], 1e-3) for x, w in zip(views, weights, strict=True)]
    share = (target[held].sum() + 0.5) / (len(held) + 1)
    by_cell = np.zeros(WORD_CELLS + 1, np.float32)
    by_cell[cells], by_cell[-1] = weights[0][:-1], weights[0][-1]
    return Model(by_cell, mean, scale, weights[1], lines[0], lines[1], float(np.log(share / (1 - share))))


def score(model: Model, cells: np.ndarray, row: np.ndarray, page: np.ndarray) -> np.ndarray:
    """The target's chance for each document."""
    text = np.bincount(row, model.word_weights[cells], minlength=len(page)) + model.word_weights[-1]
    layout = (page - model.page_mean) / model.page_scale @ model.page_weights[:-1] + model.page_weights[-1]
    odds = [line[0] * x + line[1] for line, x in ((model.text_line, text), (model.page_line, layout))]
    return _chance(odds[0] + odds[1] - model.prior)


def fit(documents: DataFrame, labels: DataFrame) -> dict[str, Model]:
    """A model for each target, from a bounded sample; none if no document has a label.

    A label needs quality and toxic; of several for one document, the worst counts. The sample
    takes up to ``LABELLED`` labelled and about ``UNLABELLED`` other documents, by a hash of doc_id.
    """
    known = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).cast("int").alias("low_quality"), F.max("toxic").cast("int").alias("toxic")
    )
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    share = min(1.0, 1.1 * UNLABELLED / max(documents.count(), 1))
    documents = documents.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))

    @F.arrow_udf("struct<cells: binary, page: binary>")
    def describe(text: pa.Array, language: pa.Array, source: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in words.text_slices(text):
            here = slice(at, at := at + len(part))
            cells, row, repeats = word_cells(part)
            page = page_features(part, language[here], source[here], repeats)
            columns = binary_rows(cells.astype("<u4"), np.searchsorted(row, np.arange(len(part) + 1))), binary_rows(page.reshape(-1), np.arange(len(part) + 1) * page.shape[1])
            parts.append(pa.StructArray.from_arrays(columns, ["cells", "page"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("cells", pa.binary()), ("page", pa.binary())]))

    features = describe("text", "lang", "source").alias("features")
    labelled = documents.join(F.broadcast(known), "doc_id").select(*TARGETS, features)
    others = documents.where((F.xxhash64(F.lit(1), "doc_id") / 2.0**64 + 0.5) < share).join(F.broadcast(known), "doc_id", "left_anti")
    others = others.limit(2 * UNLABELLED).select(*(F.lit(-1).alias(x) for x in TARGETS), features)
    sample = labelled.limit(2 * LABELLED).union(others).select(*TARGETS, "features.*").toPandas()
    if not (sample["toxic"] >= 0).any():
        return {}
    present = [np.frombuffer(x, "<u4") for x in sample["cells"]]
    page = np.frombuffer(b"".join(sample["page"]), np.float32).reshape(len(sample), -1)
    return {x: train(present, page, sample[x].to_numpy()) for x in TARGETS}


def scores(documents: DataFrame, models: dict[str, Model]) -> Column:
    """A column of chances from 0 to 1, ``low_quality`` and ``toxic``; null if there are no models.

    A null or empty text is scored as a text without words.
    """
    kind = f"struct<{', '.join(f'{x}: double' for x in TARGETS)}>"
    if not models:
        return F.lit(None).cast(kind)
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(kind)
    def judge(text: pa.Array, language: pa.Array, source: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in words.text_slices(text):
            here = slice(at, at := at + len(part))
            cells, row, repeats = word_cells(part)
            page = page_features(part, language[here], source[here], repeats)
            parts.append(pa.StructArray.from_arrays([pa.array(score(shared.value[x], cells, row, page)) for x in TARGETS], list(TARGETS)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(x, pa.float64()) for x in TARGETS]))

    return judge(F.col("text"), F.col("lang").cast("string"), F.col("source").cast("string"))


def judge_documents(documents: DataFrame, labels: DataFrame, result: str = "verdict") -> DataFrame:
    """All documents with a column ``result``: low_quality, toxic, and keep.

    keep is false where either chance is a half or more. Without any labels the chances are null
    and every document is kept. An existing column of that name is replaced.
    """
    judged = documents.withColumn(result, scores(documents, fit(documents, labels)))
    rejected = F.greatest(*(F.col(result)[x] for x in TARGETS)) >= 0.5
    chances = [F.col(result)[x].alias(x) for x in TARGETS]
    return judged.withColumn(result, F.struct(*chances, F.coalesce(~rejected, F.lit(True)).alias("keep")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chances of being of low quality and toxic, and whether it is kept."""
    documents = tables.read(spark, root, "documents")
    return judge_documents(documents, tables.read(spark, root, "labels")).select("doc_id", "verdict.*")
