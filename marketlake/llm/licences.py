"""Find documents that are a known licence, whatever their case, punctuation, spelling or holder."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common licences, a file for each by its SPDX name. Short ones are without their title.
TEXTS = Path(__file__).with_name("licence_texts")
#: Titles that may stand above the short ones.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The BSD 3-Clause License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License", "The zlib License"),
}

#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
    "recognised": "recognized",
    "favour": "favor",
    "honour": "honor",
    "whilst": "while",
    "fulfil": "fulfill",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
}


def canonical_text(text: Column) -> Column:
    """Lower-case words with one space between; copyright lines go and spellings are unified.

    A copyright line starts with the word or sign, after any punctuation, and names a year or a
    sign. Null and texts without words become empty.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n©]*+(?:copyright\b(?=[^\n]*(?:©|\(c\)|[0-9]{4}))|©|\(c\))[^\n]*", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*$", " ")
    words = F.concat(F.lit(" "), F.regexp_replace(F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    # The BSD licences name the holder within their sentences.
    named = r" (neither the name of|software is provided by|in no event shall) (?:[^ ]++ ){1,12}?(nor the names of|and contributors as is|or contributors be liable) "
    return F.trim(F.regexp_replace(F.regexp_replace(words, " ++", " "), named, " $1 the copyright holder $2 "))


def wordings(name: str, text: str) -> set[str]:
    """A licence's text in the forms in which it is given as a whole.

    Its title may be missing, its list may have numbers or other marks, blanks for year and holder may be filled in, and what
    follows the terms may be left out.
    """
    texts = {text, re.sub(r"\[yyyy\]", "2000", text)}
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    texts |= {terms, terms + end}
    if name in TITLES:
        texts |= {re.sub(r"(?m)^ *[0-9]\. ", "* ", x) for x in texts}
        texts |= {f"{title}\n\n{x}" for title in TITLES[name] for x in texts}
    return texts


def common_licences(spark: SparkSession) -> DataFrame:
    """(name, text) of common licences, in all their wordings."""
    files = sorted(TEXTS.glob("*.txt"))
    rows = [(file.stem, text) for file in files for text in sorted(wordings(file.stem, file.read_text(encoding="utf-8")))]
    return spark.createDataFrame(rows, "name string, text string")


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, licence): the digest of each whole text, and the licence that has it too.

    ``known`` has name and text. A digest that several names share gives the first by name. Texts
    that are no licence have null; texts without words match nothing, and have a null digest.
    """
    def digested(frame: DataFrame, column: str) -> DataFrame:
        plain = frame.select(F.col(column), canonical_text(F.col("text")).alias("plain"))
        return plain.select(column, F.when(F.col("plain") != "", F.sha2("plain", 256)).alias("digest"))

    names = digested(known, "name").where("digest IS NOT NULL").groupBy("digest").agg(F.min("name").alias("licence"))
    return digested(documents, "doc_id").join(names, "digest", "left").select("doc_id", "digest", "licence")
