"""Ingestion of external data: full tables, delimited file deliveries and the raw request log."""
