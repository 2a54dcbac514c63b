"""Runnable jobs: each function takes ``(spark, root)``, reads the tables it needs from the
folder ``root`` and returns the job's result as a lazy DataFrame."""
