"""Registrations, logins and deletions judged continuously over the account request log.

Each micro-batch applies the batch rules of :mod:`marketlake.operators.accounts`. The state
that carries across batches is read back from the verdicts already written: emails taken by
accepted registrations and accounts removed by accepted deletions. Registrations see stored
accounts plus earlier accepted registrations; deletions see stored accounts minus earlier
removals; logins see the stored accounts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.accounts import delete_accounts, login_audit, register_accounts
from marketlake.streaming.common import earlier_batches, read_log_stream, read_output, run_available, write_batch

VERDICTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("account_id", T.LongType()),
])


def run_account_stream(spark: SparkSession, source_root: str, accounts: DataFrame, output_root: str,
                       checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    verdict_path = f"{output_root}/verdicts"

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        prior = earlier_batches(spark, verdict_path, batch_id, VERDICTS)
        requests = batch.dropDuplicates(["request_id"]).join(prior.select("request_id"), "request_id", "left_anti")
        accepted = prior.where(F.col("error").isNull())
        taken = accepted.where(F.col("action").startswith("register_")).select(
            F.lit(None).cast("bigint").alias("id"), "email")
        removed = accepted.where(F.col("action") == "delete").select(F.col("account_id").alias("id"))
        regs = register_accounts(requests, accounts.select("id", "email").unionByName(taken)).verdicts
        dels = delete_accounts(requests, accounts.join(removed, "id", "left_anti")).verdicts
        logins = login_audit(requests, accounts)
        out = (regs.select("request_id", F.lit(None).cast("bigint").alias("account_id"), "error")
               .unionByName(dels.select("request_id", "account_id", "error"))
               .unionByName(logins.select("request_id", F.lit(None).cast("bigint").alias("account_id"), "error"))
               .join(requests.select("request_id", "action", "email"), "request_id"))
        write_batch(out.select(*VERDICTS.fieldNames()), verdict_path, batch_id)

    stream = read_log_stream(spark, source_root, "account_requests", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(judge_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    run_available(query)
    return read_output(spark, verdict_path, VERDICTS)
