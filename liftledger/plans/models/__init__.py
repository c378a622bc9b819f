"""Spark MLlib models fitted on the training log. Features are computed with distributed aggregations."""
