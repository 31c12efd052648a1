"""The daily inventory and sales fact: deduplication, sales gaps, product lineage and reports."""
