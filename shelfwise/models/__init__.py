"""Lightweight models trained on the availability and inventory fact tables with Spark ML."""
