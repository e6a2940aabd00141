"""Algorithms on undirected graphs stored as DataFrames.

Each iteration uses joins and aggregations with map-side combining, so no task collects a node's adjacency list.
Lineage is truncated with reliable checkpoints.
"""
