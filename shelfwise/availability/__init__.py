"""Out-of-stock detection from store sales gaps, with status adjustment and reporting."""
