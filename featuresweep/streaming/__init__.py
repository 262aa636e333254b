"""Structured Streaming jobs.

Each job reads its input table as a file stream, processes the files that have arrived since its
last run, writes its result and stops; schedule it as often as the result is needed. Checkpoints are
stored in the output folder, so an interrupted run resumes without losing or duplicating input.
No job uses a watermark, because late events must never be dropped.
"""
