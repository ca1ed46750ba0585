"""Relational building blocks shared by the reports.

Each operator is a composition of DataFrame operations that keeps hot keys
from landing in a single task: top rows come from partial aggregates or
group-limited windows, pair generation spreads large groups over buckets.
"""
