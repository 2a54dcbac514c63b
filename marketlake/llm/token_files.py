"""Token files: ids ranked by frequency, stored in one to four bytes with separate control bytes.

A folder of token files holds two Parquet tables. ``vocabulary`` lists (rank, id, count), rank 0
being the most frequent id of the corpus. ``documents`` has a row per document, ascending by
doc_id over the files in name order (null first, equal ids by content):

- ``shard``, ``position``: the file and the place in the whole order,
- ``n_tokens``: the number of ids,
- ``control``: a byte for each four ids, with two bits each that say how many bytes the id's rank
  takes, less one; the first id has the lowest bits,
- ``payload``: the ranks' bytes, lowest first.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import tables, words
from marketlake.llm.piece_cache import PieceCache, binary_rows
from marketlake.session import scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0

_FOUR = np.arange(4)
# Bytes taken by each of the four ids that a control byte describes.
_WIDTHS = ((np.arange(256)[:, None] >> (2 * _FOUR)) & 3) + 1


def pack(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and where each row's begin, payload bytes and where each row's begin."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    width = 1 + (ranks >= 1 << 8).astype(np.int64) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    counts = np.diff(bounds)
    control_bounds = np.concatenate(([0], np.cumsum((counts + 3) // 4)))
    codes = np.zeros(4 * control_bounds[-1], np.uint8)
    codes[np.arange(len(ranks)) + np.repeat(4 * control_bounds[:-1] - bounds[:-1], counts)] = width - 1
    control = (codes.reshape(-1, 4) << (2 * _FOUR).astype(np.uint8)).sum(axis=1, dtype=np.uint8)
    payload = ranks.view(np.uint8).reshape(-1, 4)[_FOUR < width[:, None]]
    return control, control_bounds, payload, np.concatenate(([0], np.cumsum(width)))[bounds]


def unpack(control: np.ndarray, control_bounds: np.ndarray, payload: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of all rows in order; ``counts`` has the number of each row's ids."""
    bounds = np.concatenate(([0], np.cumsum(counts)))
    used = np.arange(bounds[-1]) + np.repeat(4 * control_bounds[:-1] - bounds[:-1], counts)
    width = _WIDTHS[control].reshape(-1)[used]
    ranks = np.zeros((len(width), 4), np.uint8)
    ranks[_FOUR < width[:, None]] = payload
    return ranks.view("<u4").reshape(-1)


@lru_cache(maxsize=2)
def _cache(definition: str) -> PieceCache:
    """Once for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceCache(
        lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], lower=False
    )


def _ended(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each row's."""
    ended = bounds + np.arange(len(bounds))
    out = np.full(ended[-1], end_id, ids.dtype)
    keep = np.ones(len(out), bool)
    keep[ended[1:] - 1] = False
    out[keep] = ids
    return out, ended


def write_token_files(
    spark: SparkSession, documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID
) -> None:
    """Encode every document's ``text`` (null: empty), end it with ``end_id``, and write the files.

    ``path`` must not exist. Texts are encoded once: their ids go to a scratch table first, since
    ranks need the counts of the whole corpus. Only the counts, one row for each id of the
    vocabulary, and the bounds between files pass through the driver.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        definition = file.read()
    size = max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()) + 1
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        cache, parts = _cache(shared.value), []
        for part in words.text_slices(texts):
            ids, bounds = cache.ids_of(part)
            parts.append(binary_rows(*_ended(ids.astype(kind), bounds, end_id)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    plain = tables.saved(
        documents.select(F.col("doc_id").alias("doc_id"), encode("text").alias("ids")), scratch_path(spark, "token-ids")
    )

    def count(batches):
        total = np.zeros(max(size, end_id + 1), np.int64)
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                total += np.bincount(words.text_bytes(part)[0].view(kind), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    counts = plain.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    ranked = counts.toPandas().sort_values(["count", "id"], ascending=[False, True], ignore_index=True)
    rank_of = np.zeros(max(size, end_id + 1), np.uint32)
    rank_of[ranked["id"]] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank_of)
    spark.createDataFrame(
        [(n, int(i), int(c)) for n, (i, c) in enumerate(zip(ranked["id"], ranked["count"], strict=True))],
        "rank int, id int, count long",
    ).coalesce(1).write.parquet(f"{path}/vocabulary")

    @F.arrow_udf("struct<n_tokens: bigint, control: binary, payload: binary>")
    def store(column: pa.Array) -> pa.Array:
        parts = []
        for part in words.text_slices(column):
            data, bounds = words.text_bytes(part)
            bounds = bounds // np.dtype(kind).itemsize
            control, control_bounds, payload, payload_bounds = pack(ranks.value[data.view(kind)], bounds)
            rows = [pa.array(np.diff(bounds)), binary_rows(control, control_bounds), binary_rows(payload, payload_bounds)]
            parts.append(pa.StructArray.from_arrays(rows, ["n_tokens", "control", "payload"]))
        return pa.concat_arrays(parts) if parts else pa.array([], _STORED)

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = documents.agg(F.percentile_approx("doc_id", [k / shards for k in range(1, shards)], 20 * shards)).first()[0]
    edges = F.lit(sorted(set(edges or [])) or [0])
    shard = F.coalesce(F.array_size(F.filter(edges, lambda edge: edge < F.col("doc_id"))), F.lit(0))
    (
        plain.select("doc_id", shard.alias("shard"), store("ids").alias("stored"))
        .select("doc_id", "shard", "stored.*")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("doc_id", "payload", "control")
        .withColumn("position", F.monotonically_increasing_id())
        .write.option("compression", "zstd")
        .parquet(f"{path}/documents")
    )


_STORED = pa.struct([("n_tokens", pa.int64()), ("control", pa.binary()), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``position`` in the files, ``doc_id``, ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(f"{path}/documents")
    vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").toPandas()
    by_rank = spark.sparkContext.broadcast(vocabulary["id"].to_numpy("<u4"))

    @F.arrow_udf("binary")
    def load(count: pa.Array, control: pa.Array, payload: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in words.text_slices(payload):
            here = slice(at, at := at + len(part))
            counts = count[here].to_numpy(zero_copy_only=False)
            ranks = unpack(*words.text_bytes(control[here]), words.text_bytes(part)[0], counts)
            parts.append(binary_rows(by_rank.value[ranks], np.concatenate(([0], np.cumsum(counts)))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return stored.select("position", "doc_id", "n_tokens", load("n_tokens", "control", "payload").alias("ids"))


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """For every document's ``position``, ``start``: the number of ids in the files before it."""
    stored = spark.read.parquet(f"{path}/documents").select("shard", "position", "n_tokens")
    # Running totals within a shard, plus those of the shards before it: one row for each shard.
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("position")) - F.col("n_tokens")
    starts = stored.withColumn("within", within).join(F.broadcast(before), "shard")
    return starts.select("position", (F.col("before") + F.col("within")).alias("start"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark, tables.read(spark, root, "documents"), path)
    digests = read_token_files(spark, path).select("position", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return digests.join(document_starts(spark, path), "position").select("doc_id", "start", "n_tokens", "ids_crc32")
