"""Structured Streaming jobs: mood and journal ingest, daily counts, the risk
monitor and crisis alerts.

Sources are folders that raw Parquet files land in.  Re-delivered copies are
dropped by id in whatever order files arrive; the ids are kept in state on
disk.  Where files are sure to land in time, a de-duplication delay bounds that
state, and rows that arrive later than it are then dropped.  Every job
checkpoints to a folder under the output folder and can be stopped and
restarted at any point.
"""
