"""Quoting and escaping helpers for building Spark SQL expressions."""


def identifier(name: str) -> str:
    """Quote a column or field name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
