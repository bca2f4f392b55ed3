"""Streaming jobs that update tables as files arrive, with exactly-once semantics across restarts.

Logs can arrive days late and late rows must not be dropped, so these streams do not use watermarks. State is stored
in RocksDB and checkpointed next to the output table.
"""
