"""Byte-pair encoding by a queue of merges over linked symbols, and decoding by vocabulary strings."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import tables, words
from marketlake.llm.piece_cache import PieceCache, binary_rows

VOCABULARY_FILE = "word_bpe_49k.json"


class SymbolBpe:
    """The merges and vocabulary of a ``tokenizer.json`` file.

    The file's own normaliser and split rules prepare the text. Truncation, padding and
    post-processing are not applied. Special tokens written in a text become their own ids.
    """

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        specials = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.specials = specials
        self.strings = [""] * (max([*self.vocabulary.values(), *specials.values()]) + 1)
        for text, number in [*self.vocabulary.items(), *specials.items()]:
            self.strings[number] = text
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids = self.vocabulary[left], self.vocabulary[right]
            self.merges[ids] = rank, self.vocabulary[left + right]
        rules = Tokenizer.from_str(definition)
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self._split = rules.pre_tokenizer.pre_tokenize_str

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until none can merge."""
        merges = self.merges
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue = []
        for at in range(len(symbols) - 1):
            if found := merges.get((symbols[at], symbols[at + 1])):
                queue.append((found[0], at, found[1], symbols[at], symbols[at + 1]))
        heapq.heapify(queue)
        while queue:
            _, at, merged, left, right = heapq.heappop(queue)
            follower = after[at]
            if symbols[at] != left or follower < 0 or symbols[follower] != right:
                continue  # stale: one of the two has merged meanwhile
            symbols[at], symbols[follower] = merged, -1
            after[at] = beyond = after[follower]
            if beyond >= 0:
                before[beyond] = at
                if found := merges.get((merged, symbols[beyond])):
                    heapq.heappush(queue, (found[0], at, found[1], merged, symbols[beyond]))
            if (back := before[at]) >= 0 and (found := merges.get((symbols[back], merged))):
                heapq.heappush(queue, (found[0], back, found[1], symbols[back], merged))
        return [x for x in symbols if x >= 0]

    def _plain(self, text: str) -> list[int]:
        out: list[int] = []
        for piece, _ in self._split(self._normalize(text)):
            symbols = [*piece[:-1], piece[-1] + self.suffix]
            out += self.merge([self.vocabulary[x] for x in symbols if x in self.vocabulary])
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of any text; the specials found first are those that start leftmost."""
        out: list[int] = []
        while text:
            found = [(at, -len(x), x) for x in self.specials if (at := text.find(x)) >= 0]
            if not found:
                return out + self._plain(text)
            at, _, special = min(found)
            out += self._plain(text[:at]) if at else []
            out.append(self.specials[special])
            text = text[at + len(special) :]
        return out

    def encode_all(self, texts: Sequence[str]) -> list[list[int]]:
        return [self.encode(x) for x in texts]

    def decode(self, ids: Sequence[int]) -> str:
        """Vocabulary strings of the ids, with a space between each two."""
        return " ".join(self.strings[i] for i in ids)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[SymbolBpe, PieceCache, pa.Array]:
    """Once for each Python worker."""
    bpe = SymbolBpe(definition)
    return bpe, PieceCache(bpe.encode_all, lower=True), pa.array(bpe.strings)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, tokenizer_file: str | None = None) -> Column:
    """The text's token ids as little-endian unsigned 32-bit integers; null counts as empty.

    ``tokenizer_file`` is read on the driver and sent to the executors; by default it is the
    word vocabulary in the folder that TOKENIZER_DIR names.
    """
    definition = spark.sparkContext.broadcast(_definition(tokenizer_file))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        cache = _loaded(definition.value)[1]
        parts = [binary_rows(*cache.ids_of(x)) for x in words.text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode(text)


def _decoded(ids: np.ndarray, bounds: np.ndarray, strings: pa.Array) -> pa.Array:
    """The texts that rows of ids stand for: their vocabulary strings, with a space between each two."""
    tokens = strings.take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), tokens), " ")


def decoded(spark: SparkSession, ids: Column, tokenizer_file: str | None = None) -> Column:
    """The text that ``encoded`` ids stand for, special tokens included; null stays null."""
    definition = spark.sparkContext.broadcast(_definition(tokenizer_file))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        strings, parts = _loaded(definition.value)[2], []
        for part in words.text_slices(column):
            data, bounds = words.text_bytes(part)
            joined = _decoded(np.frombuffer(data.tobytes(), "<u4"), bounds // 4, strings)
            parts.append(pc.if_else(part.is_null(), None, joined))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


_TOKENS = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])


def round_trip(spark: SparkSession, text: Column, tokenizer_file: str | None = None) -> Column:
    """``ids`` as by ``encoded``, and ``decoded`` from these ids, in one pass over the texts."""
    definition = spark.sparkContext.broadcast(_definition(tokenizer_file))

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        _, cache, strings = _loaded(definition.value)
        parts = []
        for part in words.text_slices(texts):
            ids, bounds = cache.ids_of(part)
            parts.append(pa.StructArray.from_arrays([binary_rows(ids, bounds), _decoded(ids, bounds, strings)], fields=list(_TOKENS)))
        return pa.concat_arrays(parts) if parts else pa.array([], _TOKENS)

    return there_and_back(text)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = tables.read(spark, root, "documents")
    tokens = documents.select("doc_id", round_trip(spark, F.col("text")).alias("tokens")).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def with_tokens(spark: SparkSession, documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` to all documents; other columns stay.

    Columns of these names that the documents already have are replaced.
    """
    tokens = tables.free_name(documents, "tokens")
    return (
        documents.withColumn(tokens, round_trip(spark, F.col("text"), tokenizer_file))
        .withColumn("token_ids", F.col(tokens)["ids"])
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
        .withColumn("decoded", F.col(tokens)["decoded"])
        .drop(tokens)
    )
