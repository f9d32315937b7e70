"""Structured Streaming jobs that incrementally update warehouse tables.

Late rows are never dropped, so a watermark cannot be used to evict entries from Spark's state
store. State for a team, player or match is therefore stored in a keyed table, and each micro-batch
writes only the affected keys. Every merge is idempotent, so a batch can be replayed after a
restart.
"""
