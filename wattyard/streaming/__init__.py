"""Streaming jobs that incrementally update tables from order events and incoming extract files.

Events are delivered at least once, out of order and up to days late, and none may be lost. A
watermark would drop late events, and a state store without one would grow unbounded. Each job
therefore keeps its state in bucketed Parquet tables. A micro-batch looks up its own keys and
appends only changed rows, so redelivered events cause no writes.
"""
