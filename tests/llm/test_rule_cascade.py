"""The rule cascade against plain-Python counts and against the same rules without short cuts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlake.llm import rule_cascade

SPACE = r"\x20\x09-\x0D"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with repeats, shouting, symbols and odd texts."""
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "Li", "mé", "zu", "tra") for b in ("n", "rt", "s", "vel", "x", "ß")]
    lines = [" ".join(draw.choices(vocabulary, k=12)) for _ in range(30)]
    rows = ["\n".join(draw.choices(lines, k=draw.choice((1, 4, 40)))) for _ in range(60)]
    rows += [x.upper() for x in rows[:3]] + [x.replace(" ", " $$ ") for x in rows[:3]]
    return [*rows, None, "", " \n\n ", "\n" + lines[0] + "\n" + lines[0] + " \r\n" + lines[0], "same " * 50, "　é" * 9, "word " * 30_000]


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    own = re.findall(f"[^{SPACE}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
    often = Counter(windows)
    repeated = {k + i for k, x in enumerate(windows) if often[x] > 1 for i in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_and_basic_rules_match_plain_python(spark, texts, scratch):
    frame = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], "doc_id long, text string, kept string")
    frame.write.parquet(f"{scratch}/documents.parquet")
    found = {x["doc_id"]: x for x in rule_cascade.documents_by_rules(spark, scratch).collect()}
    for k, text in enumerate(texts):
        n, *rest = counts(text)
        failed = n < 20 or 100 * rest[-1] > 30 * n
        assert tuple(found[k])[1:7] == (n, *rest, failed), repr(text)[:80]
        assert not (failed and found[k]["kept"])
    assert any(x["kept"] for x in found.values())


def test_the_order_of_the_rules_never_changes_a_verdict(spark, texts):
    frame = spark.createDataFrame([(k, x) for k, x in enumerate([*texts, *texts[:5]])], "doc_id long, text string")
    found = [
        {x["doc_id"]: x["verdict"]["kept"] for x in rule_cascade.judge_by_rules(frame, rules, reported).collect()}
        for rules, reported in (
            (rule_cascade.RULES, ()),
            (rule_cascade.RULES[::-1], (rule_cascade.repeat_values,)),
        )
    ]
    assert found[0] == found[1] and len(set(found[0].values())) == 2
    alone = [rule_cascade.judge_by_rules(frame, (rule,)).where("NOT verdict.kept").count() for rule in rule_cascade.RULES]
    assert all(alone)
    assert rule_cascade.judge_by_rules(frame.limit(0)).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first(spark, texts):
    frame = spark.createDataFrame([(x,) for x in texts], "text string")
    never = rule_cascade.Rule("never", (rule_cascade.repeat_values,), lambda x: x["n_repeat_words"] < 0)
    always = rule_cascade.Rule("always", (rule_cascade.size_values,), lambda x: x["n_words"] >= 0)
    assert [x.name for x in rule_cascade.ordered_rules(frame, (never, always))] == ["always", "never"]
