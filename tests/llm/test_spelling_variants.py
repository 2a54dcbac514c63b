"""Spelling variants against an edit-distance comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlake.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    letters = "abéÿ×"
    vocabulary = {"".join(draw.choices(letters, k=draw.choice((4, 5, 6, 9)))) for _ in range(250)}
    vocabulary |= {f"common{a}{b}ending" for a in letters for b in letters} | {"chain", "chains", "chainss", "chainsss"}
    listed = sorted(vocabulary)
    common = {x: 3 * 2 ** draw.randrange(5) for x in listed} | {"chain": 96, "chains": 40, "chainss": 12, "chainsss": 5}
    every = [x.upper() if x.isascii() and k % 3 == 0 else x for x in listed for k in range(common[x])]
    draw.shuffle(every)
    return [" ".join(every[k : k + 50]) for k in range(0, len(every), 50)] + [None, "", "12 ,", "ÉCOLE École école école École", "q" * 40_000]


@pytest.mark.parametrize("group", [32, 2])
def test_forms_and_roots_match_all_pairs(spark, texts, monkeypatch, group):
    monkeypatch.setattr(spelling_variants, "GROUP", group)
    lower = ["".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "") for text in texts]
    counts = Counter(x for text in lower for x in re.findall("[a-zÀ-ÿ]+", text) if len(x) >= 5)
    counts = {x: n for x, n in counts.items() if n >= 3}
    near = {x: [y for y in counts if abs(len(x) - len(y)) < 2 and one_edit(x, y)] for x in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    frame = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, n int")
    found = {tuple(x) for x in spelling_variants.group_variants(frame).collect()}
    assert found == {(x, form[x], root(x), n, len(near[x]), counts.get(form[x])) for x, n in counts.items()}
    assert root("chainsss") == "chain" and any(form.values())


def test_no_words(spark):
    frame = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert spelling_variants.group_variants(frame).count() == 0
    assert spelling_variants.group_variants(frame.limit(0)).count() == 0
