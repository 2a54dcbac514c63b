"""Personal data in texts: strict patterns, and looser candidates judged by boosted trees.

Strict patterns with checks find e-mail addresses, IP addresses, card and phone numbers. Looser
patterns propose more spans, which may overlap. Trees judge these by format and context. They learn
from strict findings rewritten into loose forms, against candidates that fail their kind's check or
are of another kind. A threshold set on held-out ones selects the spans to add. All of it is
built-in column expressions; the trees become one as well.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables

#: Kinds in the order in which spans with the same start are listed. A pattern that starts with a
#: run of characters may only start where the run does, or where the match before ended.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NAME = r"[^\s@<>,;()\[\]{}]"
_LABEL = r"[^\s@<>,;()\[\]{}.]++"
CANDIDATES = {
    "email": rf"(?i)(?:(?<!{_NAME})|\G){_NAME}++(?: ?@ ?| ?[(\[{{] ?at ?[)\]}}] ?| at (?={_LABEL} dot )){_LABEL}(?:(?:\.| ?[(\[{{] ?dot ?[)\]}}] ?| dot ){_LABEL})*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:(?:[.:-]|\[\.\]|\(\.\))[0-9]++)++",
    "phone": r"[+(]?[0-9][0-9 ()./-]{6,40}[0-9]",
}
#: Card numbers are sought at each number in a text, for each length, as others may stand next to them.
CARD_DIGITS = range(14, 20)
_CARD_GAP = "[ ./_-]{0,3}+"
KINDS = list(BASE)

#: Bounds of the training sample: documents that are searched for candidates, and candidates.
TRAINING_DOCUMENTS = 5_000
TRAINING_CANDIDATES = 20_000
PRECISION = 0.95
CONTEXT = 24
FEATURES = {
    "kind": lambda x: x["span"]["kind"],
    "holds": lambda x: x["holds"].cast("int"),
    "length": lambda x: F.length(x["text"]),
    "digits": lambda x: F.length(_digits(x["text"])),
    "dots": lambda x: F.length(x["text"]) - F.length(F.replace(x["text"], F.lit("."), F.lit(""))),
    "at": lambda x: x["text"].contains("@").cast("int"),
    "plus": lambda x: x["text"].startswith("+").cast("int"),
    "spaces": lambda x: F.length(x["text"]) - F.length(F.replace(x["text"], F.lit(" "), F.lit(""))),
    "groups": lambda x: F.size(F.split(x["text"], "[^0-9]++")),
    "cue": lambda x: x["before"].rlike(r"(?i)(?:mail|phone|tel|call|fax|contact|card|visa|address|\bip)\W*$").cast("int"),
    "word_before": lambda x: x["before"].rlike(r"[\p{L}\p{N}]$").cast("int"),
    "word_after": lambda x: x["after"].rlike(r"^[\p{L}\p{N}]").cast("int"),
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def _passes_luhn(digits: Column) -> Column:
    """Doubling each second digit from the right, the digits of the results add up to tens."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    length = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), length), F.lit(0), add)
    return F.when(length.between(2, 30), total % 10 == 0).otherwise(False)


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of a strict pattern passes the kind's check."""
    if kind == "ip":
        parts = F.split(match, r"\.")
        return ~F.exists(parts, lambda x: F.length(F.regexp_replace(x, "^0+", "")).between(4, 1 << 30) | (F.right(x, F.lit(3)).cast("int") > 255))
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(14, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _holds_loosely(kind: str, match: Column) -> Column:
    """Whether a match of a loose pattern can be of its kind at all."""
    dotted = r"^[0-9]++(?:\.[0-9]++){3}$"
    if kind == "email":
        return match.rlike(r"(?i)(?:\.|[ (\[{]dot[ )\]}] ?)\p{L}{2,}$")
    if kind == "ip":
        plain = F.regexp_replace(match, r"\[\.\]|\(\.\)", ".")
        return plain.rlike(dotted) & _holds(kind, plain)
    return _holds(kind, match) & ~match.rlike(dotted)


def _loose_forms(kind: str, match: Column) -> list[Column]:
    """Other ways in which people write what a strict pattern finds."""
    if kind == "email":
        name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
        spelled = F.concat(name, F.lit(" at "), F.replace(host, F.lit("."), F.lit(" dot ")))
        return [*(F.concat(name, F.lit(at), host) for at in (" (at) ", "(at)", " [at] ")), spelled]
    if kind == "ip":
        return [F.replace(match, F.lit("."), F.lit(dot)) for dot in ("[.]", "(.)")]
    if kind == "card":
        return [_digits(match), *(F.regexp_replace(_digits(match), "(.{4})(?=.)", f"$1{gap}") for gap in (" ", ".", "  "))]
    return [F.substring(match, 2, 1 << 30), F.concat(F.lit("00"), F.substring(match, 2, 1 << 30)), F.regexp_replace(match, r"^\+[0-9]{1,3}[ .-]", "")]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as structs of text, start and end in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zero = F.lit(0)
    start = F.struct(zero.alias("at"), F.array().cast("array<struct<text:string,start:int,end:int>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        end = first + F.length(pair["text"])
        span = F.struct(pair["text"].alias("text"), first.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("text")), lambda x: x["text"].isNotNull())
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their checks, ordered by start, then kind."""
    def of(kind: str) -> Column:
        held = F.filter(matches(text, BASE[kind]), lambda x: _holds(kind, x["text"]))
        return F.transform(held, lambda x: _span(x, kind))

    return F.array_sort(F.concat(*(of(kind) for kind in BASE)))


def _span(x: Column, kind: str) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"))


def _card_matches(text: Column) -> Column:
    """Like ``matches``, for all runs of whole numbers that together have as many digits as a card."""
    def of(digits: int) -> Column:
        pattern = f"(?=((?<![0-9])[0-9](?:{_CARD_GAP}[0-9]){{{digits - 1}}}(?![0-9])))"
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
        # The parts between the starts of matches; the space keeps a first match from starting the text.
        parts = F.split(F.concat(F.lit(" "), text), pattern)
        return F.transform(found, lambda x, k: F.struct(x.alias("text"), start(parts, k).alias("start"), (start(parts, k) + F.length(x)).alias("end")))

    def start(parts: Column, k: Column) -> Column:
        return F.aggregate(F.slice(parts, 1, k + 1), F.lit(-1), lambda total, x: total + F.length(x))

    some = text.rlike(f"[0-9](?:{_CARD_GAP}[0-9]){{{CARD_DIGITS[0] - 1}}}")
    return F.when(some, F.concat(*map(of, CARD_DIGITS))).otherwise(F.array().cast("array<struct<text:string,start:int,end:int>>"))


def _candidate(text: Column, kind: str, x: Column, own: Column) -> Column:
    """A span with ``own`` as its text, the text around it, and whether it can be right.

    Digits within a longer word, such as a key in hexadecimal, are no number of their own.
    """
    before = F.substring(text, F.greatest(x["start"] - CONTEXT, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT)))
    after = F.substring(text, x["end"] + 1, F.lit(CONTEXT))
    holds = _holds_loosely(kind, own) & ~before.rlike(r"[\p{L}\p{N}]$") & ~after.rlike(r"^[\p{L}\p{N}]")
    span = _span(x, kind).alias("span")
    return F.struct(span, own.alias("text"), before.alias("before"), after.alias("after"), F.coalesce(holds, F.lit(False)).alias("holds"))


def candidate_spans(text: Column) -> Column:
    """Spans of the loose patterns, with their text, the text around them, and whether they can be right."""
    def of(kind: str) -> Column:
        found = _card_matches(text) if kind == "card" else matches(text, CANDIDATES[kind])
        return F.transform(found, lambda x: _candidate(text, kind, x, x["text"]))

    return F.concat(*map(of, KINDS))


def rewritten_spans(text: Column, base: Column) -> Column:
    """The strict spans as candidates in each of their loose forms."""
    def of(kind: str) -> Column:
        own = F.filter(base, lambda x: x["kind"] == KINDS.index(kind))
        forms = lambda x: _loose_forms(kind, F.substring(text, x["start"] + 1, x["end"] - x["start"]))
        return F.flatten(F.transform(own, lambda x: F.array(*(_candidate(text, kind, x, form) for form in forms(x)))))

    return F.filter(F.concat(*map(of, KINDS)), lambda x: x["holds"])


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def _tree(lines: list[str], candidate: Column) -> Column:
    """One tree of a model's printed form as an expression."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, candidate)
    lines.pop(0)  # Else
    value = list(FEATURES.values())[int(feature)](candidate)
    return F.when(value <= float(bound), low).otherwise(_tree(lines, candidate))


def margin(model: GBTClassificationModel, candidate: Column) -> Column:
    """The model's weighted sum over its trees; above 0 is more likely personal data than not."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        total = total + weight * _tree(tree.toDebugString.strip().splitlines()[1:], candidate)
    return total


def train(documents: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """A model of which candidates are like loose forms of strict findings, and the margin to add from.

    Candidates that may be right but that no strict pattern confirms have no label. The margin is the lowest at which ``PRECISION`` of the held-out candidates above it are right.
    None if the sample lacks candidates of either class, or no margin is good enough.
    """
    share = TRAINING_DOCUMENTS / max(documents.count(), 1)
    sample = documents.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) < share).select("text")
    found = sample.select("text", base_spans(F.col("text")).alias("base"))
    wrong = F.filter(candidate_spans(F.col("text")), lambda x: ~x["holds"] | _overlaps(x["span"], F.filter("base", lambda y: y["kind"] != x["span"]["kind"])))
    right = rewritten_spans(F.col("text"), F.col("base"))

    def labelled(spans: Column, label: float) -> Column:
        return F.transform(spans, lambda x: F.struct(F.lit(label).alias("label"), x.alias("candidate")))

    found = found.select(F.inline(F.concat(labelled(right, 1.0), labelled(wrong, 0.0))))
    rows = found.select("label", *(make(F.col("candidate")).cast("double").alias(name) for name, make in FEATURES.items()))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.limit(TRAINING_CANDIDATES))
    rows = rows.select("label", "features", (F.pmod(F.xxhash64(*FEATURES), F.lit(5)) == 0).alias("held")).persist()
    learn, held = rows.where("NOT held"), rows.where("held")
    try:
        if learn.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(learn)
        chance = F.round(vector_to_array(F.col("rawPrediction"))[1] / 2, 2).alias("margin")
        steps = model.transform(held).select("label", chance).groupBy("margin").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
        best, right, total = None, 0.0, 0
        for step in steps.orderBy(F.desc("margin")).limit(1000).collect():
            right, total = right + step["right"], total + step["n"]
            best = step["margin"] if right >= PRECISION * total else best
        return None if best is None else (model, best)
    finally:
        rows.unpersist()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, spans): strict spans, and these with the candidates that the trees add.

    Each is an array of (start, kind, end), with the kind as its place in ``KINDS``, ordered. Added
    spans overlap no strict one. Null texts have none.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trained = train(documents)
    found = documents.select("doc_id", "text", base_spans(F.col("text")).alias("base"))
    if trained is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    model, least = trained
    fresh = F.filter(candidate_spans(F.col("text")), lambda x: x["holds"] & ~_overlaps(x["span"], F.col("base")))
    added = F.transform(F.filter(fresh, lambda x: margin(model, x) >= least), lambda x: x["span"])
    return found.select("doc_id", "base", F.array_sort(F.array_distinct(F.concat("base", added))).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    found = find_personal_data(tables.read(spark, root, "documents"))
    counts = (
        F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)
    )
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
