"""Structured Streaming versions of the running totals and of ledger ingest.

Each running aggregate keeps its totals in Spark's state store (checkpointed
with the source offsets) and publishes the keys a micro-batch touched to a
change table, one folder per batch id, written with overwrite.  A batch that
is replayed after a failure rewrites the same folder, so the published table
never loses or double-counts rows; reading the newest version of each key
gives the running result at any time between batches.  Every 50 batches
the published table is folded into a snapshot that later reads start from.
"""
