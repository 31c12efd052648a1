"""Headerless pipe-delimited text feeds: loading, profiling, orphan key checks and publishing."""
