"""Data-quality audits. Each returns the offending rows, so an empty result means clean data."""
