"""Structured Streaming jobs that process raw post and vote files as they land.

Each job takes a lakehouse and its input streams and returns a ``DataStreamWriter`` that checkpoints to that
lakehouse. Start it with ``runner.start_with_interval`` or ``runner.run_available_now``.

Votes can arrive a year late and must not be dropped, so no job sets a watermark. State therefore grows with the
number of ids. It is stored on disk, in RocksDB or in Parquet tables, and never on the heap.
"""
