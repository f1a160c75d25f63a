"""Structured Streaming jobs: admission, live status, daily totals, long-shift alerts, log ingestion.

Each job reads a folder of Parquet files as a stream, keeps its state in a
checkpoint, and writes to an append-only table whose micro-batch partitions
are overwritten on replay, so a restart neither loses nor repeats rows.
"""
