"""Structured Streaming jobs over landing folders of raw order files.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped at any point and started again: files already processed are
skipped, state is restored, and sinks are exactly-once (the Parquet file
sink commits through its own log; ``foreachBatch`` sinks overwrite the
folder of their batch id, so a replayed batch rewrites the same rows).
"""
