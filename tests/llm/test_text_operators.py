"""Text operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import (
    components,
    contamination,
    licences,
    near_duplicates,
    paragraph_sketch,
    personal_data,
    shared_blocks,
    symbol_bpe,
    token_files,
    url_aliases,
)
from marketlake.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, key int"


@pytest.fixture(scope="module")
def texts():
    """Prose with near copies, repeats, nulls, empty and odd texts."""
    draw = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "li", "mé", "zu", "tra") for b in ("n", "rt", "s", "vel", "x", "ß")]
    rows = [" ".join(draw.choices(vocabulary, k=draw.choice((3, 30, 200)))) for _ in range(40)]
    for k in range(12):
        own = rows[k].split(" ")
        own[draw.randrange(len(own))] = "changed"
        rows.append(" ".join(own))
    return [*rows, rows[3], rows[3], None, "", " \n ", "one", "It's <|endoftext|> 12.5%　 ok", "x" * 50_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, text, None, "web", None, "clash", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "one", None, None, None, None, None), rows[0]], SCHEMA)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    found = components.connected(links).toPandas()
    assert sorted(found.groupby("component").size()) == [2, 201]
    assert components.connected(links.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(documents, texts):
    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(x) for x in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates.group_near_duplicates(documents).where("doc_id IS NOT NULL").collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(label))
    assert near_duplicates.drop_near_duplicates(documents).columns == documents.columns
    assert near_duplicates.group_near_duplicates(documents.limit(0)).count() == 0


def test_bpe_equals_the_library_and_decodes(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], symbol_bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for row in symbol_bpe.with_tokens(spark, documents).where("doc_id IS NOT NULL").collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert [int.from_bytes(row["token_ids"][k : k + 4], "little") for k in range(0, 4 * row["n_tokens"], 4)] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_the_ids_back(spark, documents, texts):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(spark, documents, path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE))
    rows = token_files.read_token_files(spark, path).join(token_files.document_starts(spark, path), "position")
    before = 0
    for row in sorted(rows.collect(), key=lambda row: row["position"]):
        text = "one" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert row["ids"] == b"".join(x.to_bytes(4, "little") for x in ids) and row["start"] == before
        before += len(ids)


def test_contamination_in_several_blocks(spark, documents, texts):
    items = [(7, " ".join(texts[1].split()[2:16])), (8, "one"), (None, None), (9, ""), (10, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (2, 1000):
        marked = contamination.mark_contamination(documents, benchmark, "key", block_windows=block)
        assert marked._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1  # one block at a time
        found = {row["doc_id"]: row["key"] for row in marked.collect()}
        assert (found[1]["n_hit"], found[1]["items"]) == (len(items[0][1].split()), ["7"])
        assert found[texts.index("one")]["items"] == ["8"] and found[texts.index(None)]["n_words"] == 0
    assert contamination.mark_contamination(documents, benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_repeated_blocks_go_from_the_later_document(spark):
    passage = "\n".join(f"line {k} of a passage that two documents share word for word" for k in range(3))
    rows = [(1, f"first\n{passage}"), (2, f"own\n\n{passage}\nend"), (3, passage), (4, None), (5, ""), (6, "own\nend")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["text"] for row in shared_blocks.delete_repeated_blocks(documents).collect()}
    assert found == {1: rows[0][1], 2: "own\n\nend", 4: None, 5: "", 6: "own\nend"}


def test_copies_go_whole_though_their_lines_occurred_apart(spark):
    lines = [f"short line {k} here" for k in range(6)]
    filler = "a line of its own that has more than ten words and number {}"
    rows = [(k, f"{filler.format(k)}\n{line}\n{filler.format(-k)}") for k, line in enumerate(lines, 1)]
    rows += [(10, "\n".join(lines)), (11, "\n".join(lines)), (12, "\n".join([*lines[3:], "new", *lines[:3]])), (13, "\n".join(lines[:2]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["text"] for row in shared_blocks.delete_repeated_blocks(documents).collect()}
    assert found == dict(rows[:7]) | {12: "new", 13: rows[9][1]}


def test_sketches_recover_all_differences(spark, documents):
    pairs = paragraph_sketch.with_next_text(documents)
    assert pairs.count() == documents.count()
    digests = spark.range(60).select(*(F.transform(F.sequence(F.lit(1), F.col("id") + k), lambda x: F.xxhash64(x)).alias(n) for k, n in ((1, "a"), (30, "b"))))
    apart = paragraph_sketch.differing(F.col("a"), F.col("b"), paragraph_sketch.sketch(F.col("a")), paragraph_sketch.sketch(F.col("b")))
    assert {row[0] for row in digests.select(apart).collect()} == {29}


def test_aliases_share_a_verdict_and_explicit_permission_wins(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://a.test/x", link.format("https://bad.test/x")),
        (2, "https://b.test/y", '<meta http-equiv="refresh" content="0; url=https://a.test/x">'),
        (3, "https://c.test/z", link.format("https://bad.test/z")),
        (4, "https://good.test/z", link.format("https://c.test/z")),
        (5, None, None),
        (6, "no address", ""),
    ]
    rules = spark.createDataFrame([("block", "bad.test", "/"), ("allow", "good.test", "/")], "verdict string, host string, path string")
    found = url_aliases.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    verdicts = {row["page_id"]: row["verdict"] for row in found.collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_licences_match_whatever_their_spelling(spark):
    known = spark.createDataFrame([("plain", "Copyright (c) 2001 A\nThis licence is granted, whilst it lasts.")], "name string, text string")
    rows = [(1, "© 2020 B & C\nTHIS LICENSE IS GRANTED -- while it lasts"), (2, "This licence is not granted"), (3, None)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {1: "plain", 2: None, 3: None}


def test_queries_tell_pages_apart_and_relative_links_count(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "https://a.test/item?id=1", link.format("https://bad.test/x")),
        (2, "https://a.test/item?id=2", ""),
        (3, "http://www.a.test/item?utm_source=y&id=1#top", ""),
        (4, "https://a.test/b/c/page", link.format("../other?k=1")),
        (5, "https://a.test/b/other?k=1", link.format("https://bad.test/y")),
        (6, "https://a.test/b/c/more", link.format("mailto:x")),
    ]
    rules = spark.createDataFrame([("block", "bad.test", "/")], "verdict string, host string, path string")
    found = url_aliases.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {row["page_id"] for row in found.where("verdict = 'block'").collect()} == {1, 3, 4, 5}


def test_common_licences_are_known_whoever_holds_them(spark):
    text = {file.stem: file.read_text(encoding="utf-8") for file in licences.TEXTS.glob("*.txt")}
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Example Works, Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE WORKS AND")
    rows = [
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{text['MIT']}"),
        ("BSD-3-Clause", f"Copyright 2001 Example Works\nAll rights reserved.\n\n{bsd}"),
        ("Apache-2.0", text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Someone")),
        (None, text["MIT"] + "Other terms apply."),
        *text.items(),
    ]
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {row["doc_id"]: row["licence"] for row in licences.find_licences(documents, licences.common_licences(spark)).collect()}
    assert found == {k: name for k, (name, _) in enumerate(rows)}


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the card number only passes the checksum.
    text = "é mail a.b@example.org, ip 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, +1 (262) 555-0100"
    wanted = {"email": "a.b@example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (262) 555-0100"}
    places = ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in wanted.items())
    rows = [(1, text), (2, None), (3, "1" * 30_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {row["doc_id"]: row["spans"] for row in found.select("doc_id", personal_data.as_text(F.col("base")).alias("spans")).collect()}
    assert spans == {1: places, 2: "", 3: ""}


def test_loose_forms_of_personal_data_are_added(spark):
    # Made-up addresses and numbers; the card numbers only pass the checksum.
    rows = []
    for k in range(240):
        card = "4111 1111 1111 1111" if k % 2 else "5500005555555559"
        odd = f"ids {4000000000000000 + 10 * k + 1} {k}.300.2.1 a@b {k}-{k}-10 {2000 + k}/10/11"
        rows.append((k, f"{'word ' * (k % 7)}mail u{k}@host{k}.example.org ip 10.0.{k}.1, {card}; +1 (262) 555-{1000 + k} or {odd}"))
    loose = {
        "email": ["jo (at) host.example.org", "al(at)host.example.org"],
        "card": ["4111111111111111", "5500005555555559"],
        "phone": ["1 (262) 555-0100"],
    }
    text = "é write jo (at) host.example.org or al(at)host.example.org, pay 4111111111111111 5500005555555559; call 1 (262) 555-0100, not 4111111111111112 or ab2625550100cd"
    rows += [(1000, text)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1000")
    row = found.select(F.size("base").alias("n"), personal_data.as_text(F.col("spans")).alias("spans")).first()
    places = {f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, own in loose.items() for x in own}
    assert row["n"] == 0 and set(row["spans"].split(",")) == places


def test_pipeline_keeps_columns_and_most_labelled_good_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, documents, root)
    assert kept.columns == documents.columns
    labels = spark.read.parquet(f"{root}/labels.parquet").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {(row["quality"], row["toxic"]): row["share"] for row in labels.groupBy("quality", "toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1, 0] > 0.95 and share[0, 0] < 0.2
