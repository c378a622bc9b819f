"""Analyses of training load, progress and engagement over time.

Window functions here run over daily or weekly aggregates, so the date range bounds the size of their partitions.
"""
