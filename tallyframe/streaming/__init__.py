"""Structured Streaming versions of the jobs.

Every stream checkpoints its progress, so a stopped job resumes where it left
off, and writes its results idempotently per micro-batch (a replayed batch
overwrites its own output), so nothing is counted twice.
"""
