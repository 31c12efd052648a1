"""Dimension maintenance: surrogate key assignment, fact key lookups and purchase-order lines."""
