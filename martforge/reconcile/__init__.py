"""Reconcile the legacy and lakehouse copies of the data, from row counts to individual values.

A ``sides`` argument maps two names to their DataFrames, source first. The names are used as
column prefixes in the result.
"""
