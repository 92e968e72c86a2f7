"""Structured Streaming jobs.

Payments and their updates can arrive weeks late and must not be lost, so no job evicts state by
watermark. Jobs that only need key lookups use Spark's on-disk state store. Jobs that need a row's
previous value or nearby rows maintain a time-sorted table, from which each batch reads only the
relevant time spans. Either way, the cost of a batch is roughly independent of that day's volume.
"""
