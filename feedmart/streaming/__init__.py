"""Restartable incremental jobs on Structured Streaming.

Each job reads new input as a stream, runs to the end of what is available
(`trigger(availableNow=True)`) and stops; the checkpoint remembers what was consumed,
so a restart neither loses nor repeats input. Every micro-batch writes with a dynamic
partition overwrite keyed by what the batch processed, so a batch replayed after a
failure rewrites the same partitions instead of adding rows twice.
"""
