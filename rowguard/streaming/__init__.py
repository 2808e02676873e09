"""Structured Streaming jobs.

An audit must include arbitrarily late data, so no job may set a watermark, and without one Spark's
state store would grow without bound. The jobs persist their state in Parquet instead. Each
micro-batch reads only the affected days or patients and writes only what changed.
"""
