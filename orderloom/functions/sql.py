"""Identifier validation and literal quoting for SQL where parameters can't be bound."""

import re


def validate_identifier(name: str) -> str:
    """Validate that a catalog name is safe to use unquoted, and return it."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"Not a plain catalog name: {name!r}")
    return name


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
