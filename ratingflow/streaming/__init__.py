"""Structured Streaming jobs that ingest requests, submissions and review files from landing directories.

Each job processes the available data and stops, or keeps running if the trigger interval ``every`` is set.
Results do not depend on arrival order, micro-batch boundaries or restarts. Late data is never dropped, so
no watermark is set and deduplication state is retained indefinitely, on disk in RocksDB.
"""
