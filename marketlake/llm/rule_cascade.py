"""Quality rules as a short-circuit cascade: the rule that rejects most per second runs first.

A document is kept if it passes every rule, so the order of the rules changes the cost and never the
verdict. The cost of each rule and the share it rejects are measured on a sample; from then on a rule
only sees the documents that all rules before it have passed.

Words are separated by ASCII white space. A null text counts as empty, and rows that are repeated are
judged alike.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables, words

#: Documents, about, on which the rules' cost and selectivity are measured. All documents are judged.
SAMPLE = 2_000
WINDOW_WORDS = 8

Values = dict[str, np.ndarray]

_SYMBOLS = words.byte_set(*((ord(x), ord(x)) for x in "#*$%&|<>"))
_UPPER, _LOWER = words.byte_set((0x41, 0x5A)), words.byte_set((0x61, 0x7A))
_LETTERS = _UPPER | _LOWER | words.byte_set((0x80, 0xFF))
_CHARACTER_STARTS = ~words.byte_set((0x80, 0xBF))


def _counts(accepted: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many accepted bytes each span has."""
    total = np.concatenate(([0], np.cumsum(accepted[data], dtype=np.int64)))
    return total[end] - total[start]


def _of_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes in the same row."""
    return words.mix(hashes + words.mix(row.astype(np.uint64)))


def size_values(texts: pa.Array) -> Values:
    """n_words, and word_chars: the code points in them."""
    data, bounds = words.text_bytes(texts)
    inside = words.NON_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    counted = [np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[bounds] for x in (begins, inside & _CHARACTER_STARTS[data])]
    return dict(zip(("n_words", "word_chars"), map(np.diff, counted), strict=True))


def character_values(texts: pa.Array) -> Values:
    """n_symbols: the characters of ``#*$%&|<>``."""
    data, bounds = words.text_bytes(texts)
    return {"n_symbols": _counts(_SYMBOLS, data, bounds[:-1], bounds[1:])}


def case_values(texts: pa.Array) -> Values:
    """n_upper and n_lower: the letters A-Z and a-z."""
    data, bounds = words.text_bytes(texts)
    return {name: _counts(x, data, bounds[:-1], bounds[1:]) for name, x in (("n_upper", _UPPER), ("n_lower", _LOWER))}


def line_values(texts: pa.Array) -> Values:
    """n_lines: the lines with a word; n_dup_lines: those of them that equal an earlier line."""
    data, bounds = words.text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    start = np.concatenate((bounds[:-1], breaks + 1))
    row = np.concatenate((np.arange(len(texts)), np.searchsorted(bounds, breaks, side="right") - 1))
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.append(row[1:] != row[:-1], True)[: len(row)]
    end = np.where(last, bounds[row + 1], np.append(start[1:], 1) - 1)
    full = _counts(words.NON_SPACE, data, start, end) > 0
    start, end, row = start[full], end[full], row[full]
    _, first = np.unique(_of_row(words.span_hashes(data, start, end), row), return_index=True)
    lines = np.bincount(row, minlength=len(texts))
    return {"n_lines": lines, "n_dup_lines": lines - np.bincount(row[first], minlength=len(texts))}


def repeat_values(texts: pa.Array) -> Values:
    """n_repeat_words: the words in runs of ``WINDOW_WORDS`` that the text has more than once."""
    found = words.words_of(texts, words.NON_SPACE)
    hashes = words.span_hashes(words.text_bytes(texts)[0], found.start, found.end)
    windows = words.grams(hashes, WINDOW_WORDS)
    whole = np.flatnonzero(found.row[: len(windows)] == found.row[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, int)
    _, which, often = np.unique(_of_row(windows[whole], found.row[whole]), return_inverse=True, return_counts=True)
    again = whole[often[which] > 1]
    opened, closed = (np.bincount(x, minlength=len(hashes) + 1) for x in (again, again + WINDOW_WORDS))
    inside = np.cumsum(opened - closed)[: len(hashes)] > 0
    return {"n_repeat_words": np.bincount(found.row[inside], minlength=len(texts))}


def echo_values(texts: pa.Array) -> Values:
    """n_echoes: the words that equal the word before them."""
    found = words.words_of(texts, words.NON_SPACE)
    again = (found.hashes[1:] == found.hashes[:-1]) & (found.row[1:] == found.row[:-1])
    return {"n_echoes": np.bincount(found.row[1:][again], minlength=len(texts))}


class Rule(NamedTuple):
    """Rejects a document where ``rejects`` is true of what the ``measures`` say of its text."""

    name: str
    measures: tuple[Callable[[pa.Array], Values], ...]
    rejects: Callable[[Values], np.ndarray]


RULES = (
    Rule("few words", (size_values,), lambda x: x["n_words"] < 20),
    Rule("repeated passages", (size_values, repeat_values), lambda x: 100 * x["n_repeat_words"] > 30 * x["n_words"]),
    Rule("repeated lines", (line_values,), lambda x: 100 * x["n_dup_lines"] > 30 * x["n_lines"]),
    Rule("echoes", (size_values, echo_values), lambda x: 5 * x["n_echoes"] > x["n_words"]),
    Rule("symbols", (size_values, character_values), lambda x: 10 * x["n_symbols"] > x["n_words"]),
    Rule("word length", (size_values,), lambda x: (x["word_chars"] < 3 * x["n_words"]) | (x["word_chars"] > 15 * x["n_words"])),
    Rule("capitals", (case_values,), lambda x: x["n_upper"] > x["n_lower"]),
)


def _measure(texts: pa.Array, rule: Rule, known: dict, rows: np.ndarray) -> Values:
    """The rule's values for the rows, which earlier rules may have measured already."""
    values = {}
    for measure in rule.measures:
        if measure not in known:
            own = measure(texts if len(rows) == len(texts) else texts.take(pa.array(rows)))
            known[measure] = {name: np.zeros(len(texts), np.int64) for name in own}
            for name, column in own.items():
                known[measure][name][rows] = column
        values |= {name: column[rows] for name, column in known[measure].items()}
    return values


def ordered_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, reported: tuple = ()) -> list[Rule]:
    """The rules by documents rejected per second on a sample of about ``SAMPLE`` documents.

    The ``reported`` measures are taken of every document anyway, and so cost a rule nothing.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                every = np.arange(len(part))
                free = {}
                _measure(part, Rule("", reported, len), free, every)
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(_measure(part, rule, dict(free), every)).sum()
                    spent[k] += time.perf_counter() - began
        columns = [pa.array(range(len(rules)), pa.int32()), pa.array(spent), pa.array(rejected)]
        yield pa.RecordBatch.from_arrays(columns, ["rule", "seconds", "rejected"])

    share = min(1.0, SAMPLE / max(documents.count(), 1))
    tried = documents.select("text").sample(share, seed=1).mapInArrow(trial, "rule int, seconds double, rejected long")
    totals = tried.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    rate = {x["rule"]: x["rejected"] / max(x["seconds"], 1e-9) for x in totals.collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -rate.get(k, 0))]


def judge_by_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, reported: tuple = (), result: str = "verdict") -> DataFrame:
    """All documents with a column ``result``: kept, and the values of the ``reported`` measures.

    A document is kept if no rule rejects it. Which rule rejects it first depends on the order, and
    is not told. An existing column of that name is replaced.
    """
    ordered = ordered_rules(documents, rules, reported)
    names = [name for measure in reported for name in measure(pa.array([""]))]
    kind = pa.struct([("kept", pa.bool_()), *((name, pa.int64()) for name in names)])

    @F.arrow_udf(f"struct<{', '.join(['kept: boolean', *(f'{x}: bigint' for x in names)])}>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for part in words.text_slices(texts):
            alive, known = np.arange(len(part)), {}
            values = _measure(part, Rule("", reported, len), known, alive)
            for rule in ordered:
                alive = alive[~rule.rejects(_measure(part, rule, known, alive))]
            kept = np.zeros(len(part), bool)
            kept[alive] = True
            parts.append(pa.StructArray.from_arrays([pa.array(kept), *(pa.array(values[x], pa.int64()) for x in names)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return documents.withColumn(result, judge("text"))


def documents_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, whether it fails the two basic rules, and whether all rules keep it."""
    measures = size_values, character_values, line_values, repeat_values
    judged = judge_by_rules(tables.read(spark, root, "documents"), RULES, measures).select("doc_id", "verdict.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias("base_failed"),
        "kept",
    )
