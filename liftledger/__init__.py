"""Reports, validated writes, audits, streams and models for a coaching training log, on Apache Spark."""

__version__ = "0.1.0"
