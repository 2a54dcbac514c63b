"""Batch jobs over the shop's tables and logs; each takes and returns DataFrames."""
