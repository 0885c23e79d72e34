"""Incremental loads with Structured Streaming.

Each load reads newly landed files with a checkpoint, processes every
micro-batch with ``foreachBatch`` and merges it into a stored table so that a
replayed batch (after a failure) or a late, older record never duplicates or
overwrites newer data. ``trigger(availableNow=True)`` runs a load as a
restartable batch job; a long-running trigger works the same way.
"""
