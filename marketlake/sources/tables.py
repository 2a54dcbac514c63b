"""Declared schemas of the shop's stored tables and raw logs, and typed readers for them.

Every reader applies the declared schema on read instead of inferring one, so a file written
with a different physical type fails loudly or is cast, never silently reinterpreted. Parquet
readers keep Spark's column pruning and filter pushdown: callers select and filter after the
read and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I, _B, _TS = (T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(),
                           T.BooleanType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # stored tables
    "categories": _schema(("id", _L), ("name", _S)),
    "products": _schema(("id", _L), ("name", _S), ("price", _D)),
    "product_categories": _schema(("id", _L), ("product_id", _L), ("category_id", _L)),
    "shop_orders": _schema(("id", _L), ("price", _D), ("status", _S), ("contract", _S),
                           ("created_at", _TS), ("email", _S)),
    "order_lines": _schema(("id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I)),
    "escrows": _schema(("contract", _S), ("customer", _S), ("courier", _S), ("owner", _S),
                       ("order_amount", _L), ("store_amount", _L), ("courier_amount", _L),
                       ("is_paid", _B), ("is_picked", _B), ("is_delivered", _B)),
    "accounts": _schema(("id", _L), ("email", _S), ("credential", _S), ("forename", _S),
                        ("surname", _S), ("role", _S)),
    # raw logs
    "catalog_lines": _schema(("file", _S), ("line_no", _L), ("line", _S)),
    "order_requests": _schema(("request_id", _L), ("ts", _TS), ("email", _S), ("address", _S),
                              ("requests", _S)),
    "lifecycle_events": _schema(("event_id", _L), ("ts", _TS), ("action", _S), ("order_id", _S),
                                ("address", _S), ("credential_status", _S),
                                ("balance", T.DecimalType(38, 0))),
    "account_requests": _schema(("request_id", _L), ("ts", _TS), ("action", _S), ("forename", _S),
                                ("surname", _S), ("email", _S), ("password", _S),
                                ("credential", _S), ("role", _S)),
    "api_calls": _schema(("call_id", _L), ("ts", _TS), ("method", _S), ("route", _S), ("role", _S),
                         ("email", _S)),
}

# Keys that identify one logical row. Logs may repeat a row on redelivery; readers of those logs
# keep one copy per key.
LOG_KEYS = {
    "order_requests": "request_id",
    "lifecycle_events": "event_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table or log from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, *, dbtable: str | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table over JDBC, split into range partitions on a numeric key.

    Without a partition column Spark reads a JDBC table in a single task, so large tables should
    always name one (normally ``id``) with bounds from the source's statistics. Columns are cast
    to the declared types, so the result is interchangeable with :func:`read_table`.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw log and keep one row per logical key (repeats are exact copies)."""
    df = read_table(spark, root, name)
    key = LOG_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


@dataclass(frozen=True)
class Shop:
    """The stored shop tables, read lazily from one folder."""

    categories: DataFrame
    products: DataFrame
    product_categories: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    escrows: DataFrame
    accounts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Shop":
        return cls(
            categories=read_table(spark, root, "categories"),
            products=read_table(spark, root, "products"),
            product_categories=read_table(spark, root, "product_categories"),
            orders=read_table(spark, root, "shop_orders"),
            order_lines=read_table(spark, root, "order_lines"),
            escrows=read_table(spark, root, "escrows"),
            accounts=read_table(spark, root, "accounts"),
        )
