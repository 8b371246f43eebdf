"""Streaming ingestion and incremental updates of the derived tables as new files arrive.

No stream sets a watermark, because late rows must always be processed. Spark may replay a
micro-batch after a restart, so every batch write is idempotent.
"""
