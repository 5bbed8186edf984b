"""Warehouse operators: validation, master reduction, enrichment, order
deduplication, surrogate keys, star building and audits."""
