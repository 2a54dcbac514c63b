"""Readers and writers: stored tables, raw logs, uploaded catalog files, snapshots, reports."""
