"""Structured Streaming jobs that update tables incrementally.

No job uses a watermark because late data must still be processed: devices report hours late and
history is corrected days later. Each job upserts only the rows that a micro-batch changes.
"""
