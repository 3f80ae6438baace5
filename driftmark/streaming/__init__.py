"""Structured Streaming jobs.

Inference logs contain rows that arrive days late, which a watermark would drop, and future-dated rows, which would
advance it too far. These jobs therefore keep their state in day-partitioned tables: each micro-batch reads only the
affected days, and a retried batch overwrites its previous output.

Each job has a `writer` that takes its input streams. The caller adds the checkpoint location and the trigger.
"""
