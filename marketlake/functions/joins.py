"""Join helpers for keys that may be null.

In a shuffled join every row with a null key hashes to the same partition, so a log where many
rows lack the key (a missing order id, an unparsable item) would put all of them in one task,
although none can match. The join key is therefore extended with a salt: 0 for rows with a key,
a deterministic hash of the row for rows without one. Rows with a key partition exactly as
before, rows without one spread over many partitions, and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_SPREAD = 256


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key`` (= ``right_key``); null keys never match.

    With one key name the key column appears once, as in ``join(..., on=name)``.
    """
    same = right_key is None or right_key == left_key
    right_key = right_key or left_key
    salt = F.when(F.col(left_key).isNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_SPREAD))).otherwise(F.lit(0))
    staged = left.withColumn("_salt", salt.cast("int"))
    other = right.withColumnRenamed(right_key, "_rkey") if same else right
    rkey = "_rkey" if same else right_key
    # Always 0, but not a constant: Spark would take a constant out of the join key, and the salt with it.
    other = other.withColumn("_rsalt", F.pmod(F.xxhash64(rkey), F.lit(1)).cast("int"))
    joined = staged.join(other, (staged[left_key] == other[rkey]) & (staged["_salt"] == other["_rsalt"]), "left")
    joined = joined.drop("_salt", "_rsalt")
    return joined.drop("_rkey") if same else joined
