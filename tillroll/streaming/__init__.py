"""Structured Streaming jobs: continuous ingest, running totals, history upkeep, request answers.

Every query keeps its progress in a checkpoint folder, so a restart resumes where it stopped.
Sinks write one folder per micro-batch id with overwrite, which makes a replayed micro-batch
idempotent: each landed file or request is taken exactly once.
"""
