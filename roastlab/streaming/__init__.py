"""Structured Streaming jobs over the arriving click stream and order feeds.

Every sink is a ``foreachBatch`` function whose effect is idempotent per
micro-batch (anti-joins against stored rows, OR-merges of flags, partition
replacement, or per-batch increments keyed by batch id), so a batch replayed
after a failure, or a query resumed from its checkpoint after a stop, neither
loses nor double counts rows. Checkpoints and stored tables belong in a
shared folder, normally below ``spark.checkpoint.dir``.
"""
