"""Helpers for column names and SQL strings: quoting, sanitizing and case-insensitive matching."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def as_column(expression: Column | str) -> Column:
    """Convert a column name or SQL expression string to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def filter_names(names: Iterable[str], include: Iterable[str]) -> list[str]:
    """Return the `names` that are in `include`, ignoring case and preserving order."""
    lowercase_names = {name.lower() for name in include}
    return [name for name in names if name.lower() in lowercase_names]


def without(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    """Return the `names` that are not in `exclude`, ignoring case and preserving order."""
    lowercase_names = {name.lower() for name in exclude}
    return [name for name in names if name.lower() not in lowercase_names]


def unique_column_name(existing_columns: Iterable[str], name: str) -> str:
    """Return a temporary column name that does not collide with `existing_columns`, ignoring case."""
    lowercase_names = {column.lower() for column in existing_columns}
    while name.lower() in lowercase_names:
        name = f"_{name}"
    return name


def slugify(text: str) -> str:
    """Reduce text to a name that needs no quoting: 'Plug-in Hybrid' becomes 'plug_in_hybrid'."""
    words = re.split(r"[ -]+", text.lower())
    name = re.sub(r"\W", "", "_".join(words), flags=re.ASCII)
    return f"_{name}" if name[:1].isdigit() else name
