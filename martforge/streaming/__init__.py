"""Structured Streaming jobs that incrementally update published tables from a landing folder.

Changes can arrive weeks late and must still be applied, so no watermark could safely evict
state from Spark's state store. The jobs store their state in tables instead, where it benefits
from partition pruning and can be queried.
"""
