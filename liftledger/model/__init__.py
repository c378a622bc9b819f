"""Data model of the training log: table schemas, codes, constraints and write operations."""
