"""marketlake: Spark jobs over an online shop's catalog, orders, escrows and accounts.

The library is plain functions over DataFrames, grouped by what they do:

* ``sources`` reads stored tables, raw logs and uploaded files with declared types, and writes
  snapshots and JSON reports;
* ``functions`` holds column expressions shared by the jobs (case- and accent-insensitive
  matching, address and email checks, first-failure verdicts, dense id assignment);
* ``operators`` holds the batch jobs: sales statistics, search, order history, catalog ingest,
  order intake, the pay/pickup/deliver lifecycle, accounts, audits and reports;
* ``streaming`` runs the same rules continuously over growing logs with checkpointed state;
* ``plans`` wires each job to a folder of tables, one function per job taking
  ``(spark, root)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
