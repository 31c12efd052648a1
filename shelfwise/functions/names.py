"""Identifier quoting for table and column names that come from a layout or configuration."""


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats its dots, spaces and keywords literally."""
    return "`" + name.replace("`", "``") + "`"
