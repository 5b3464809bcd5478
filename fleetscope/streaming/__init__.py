"""Structured Streaming jobs over arriving telemetry.

Each job reads Parquet files as they land, processes every micro-batch with
``foreachBatch`` and writes results keyed by batch id, so a batch replayed
after a restart from the checkpoint overwrites its own output instead of
doubling it.
"""
