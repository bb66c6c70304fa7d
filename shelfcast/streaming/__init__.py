"""Streaming jobs that incrementally update stored tables as files arrive.

The stored table is the only state. Each micro-batch reads the affected sections and writes only the
changed rows; a section is compacted once it accumulates many upserts. Each commit records the batch
ID, giving exactly-once processing regardless of late data or restarts. No watermark is needed, so
late rows are never dropped.

By default, a job processes all available files and returns its table. Rerun it with the same
``output`` to process new files, or set ``interval`` (e.g. ``"5 minutes"``) to keep it running.
"""
