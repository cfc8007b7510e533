"""Parse sort orders specified as Columns or ORDER BY clause strings."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Order = Column | str | Sequence[Column | str]

_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|.""", re.DOTALL
)
_SORT_KEY_PATTERN = re.compile(
    r"(?is)\s*(.+?)(?:(?<=[\s)`])(asc|desc))?(?:\s+nulls\s+(first|last))?\s*"
)


class SortKey(NamedTuple):
    """A sort expression with an optional direction and null ordering."""

    expression: Column
    descending: bool | None = None
    nulls_first: bool | None = None

    def applied_to(self, column: Column) -> Column:
        """Apply this key's ordering to `column`. Defaults to ascending, with nulls as the smallest value."""
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return (
            column.asc_nulls_last()
            if self.nulls_first is False
            else column.asc_nulls_first()
        )


def sort_keys(order: Order) -> list[SortKey]:
    """Parse sort keys such as 'effective_date desc nulls first, coalesce(a, b)'. Columns are wrapped unchanged."""
    keys = []
    for part in [order] if isinstance(order, (Column, str)) else order:
        if isinstance(part, str):
            keys += map(_parse_sort_key, _split_at_commas(part))
        elif re.search(r"(?i)[\s)](asc|desc)\s*'>$", str(part)):
            raise ValueError(
                f"Spark reads the direction in {part} as an alias; pass the text itself"
            )
        else:
            keys.append(SortKey(part))
    return keys


def to_sort_columns(order: Order) -> list[Column]:
    """Convert a sort order to a list of Column sort expressions."""
    return [
        key.expression if key[1:] == (None, None) else key.applied_to(key.expression)
        for key in sort_keys(order)
    ]


def _parse_sort_key(text: str) -> SortKey:
    if not text.strip():
        raise ValueError("an order has an empty key")
    expression, direction, nulls = _SORT_KEY_PATTERN.fullmatch(text).groups()
    return SortKey(
        F.expr(expression),
        direction and direction.lower() == "desc",
        nulls and nulls.lower() == "first",
    )


def _split_at_commas(text: str) -> list[str]:
    parts, depth = [""], 0
    for token in _TOKEN_PATTERN.findall(text):
        depth += (token in ("(", "[")) - (token in (")", "]"))
        if token == "," and not depth:
            parts.append("")
        else:
            parts[-1] += token
    return parts
