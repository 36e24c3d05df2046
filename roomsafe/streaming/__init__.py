"""Structured Streaming versions of the trigger-driven jobs.

Each stream reads a table folder as a file source, keeps its state in the
state store under a checkpoint location, and writes each micro-batch's
output to ``<sink>/batch_id=<n>`` with overwrite, so a replayed batch
replaces its own output and nothing is applied twice.  ``latest_per_key``
compacts such a sink into the current result.
"""
