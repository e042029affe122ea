"""Checkpointed streaming jobs that land posts and incrementally update tables.

Posts can arrive days late and must not be dropped, so no stream uses a watermark. Without one, Spark's state store
could never evict a key. Streaming state is therefore stored in the warehouse, mostly in journals: each micro-batch
looks up its own keys, writes only its changes, and is idempotent on replay.

Each job processes all available input and returns the table that it maintains. If ``every`` is set to a trigger
interval, the job runs until it is stopped instead.
"""
