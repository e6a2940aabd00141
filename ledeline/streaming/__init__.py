"""Structured Streaming jobs that incrementally update stored tables.

Captures can arrive years late or more than once, and none may be dropped, so no job uses a watermark. Jobs that need
per-row state store it in date-partitioned tables, and each batch reads only the partitions it affects.
"""
