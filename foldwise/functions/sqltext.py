"""SQL text for wide expressions.

A job over hundreds of features builds hundreds of expressions. Built from
``Column`` objects, each step is a separate call into the JVM; written as SQL
text, a whole expression is parsed in one call. These helpers produce that
text: quoted names, exact double literals and balanced sums (shallow trees).
"""

from __future__ import annotations

from collections.abc import Sequence


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def double(value: float) -> str:
    """An exact double literal: Python's shortest round-trip repr with the D suffix."""
    return f"({float(value)!r}D)"


def balanced_sum(terms: Sequence[str]) -> str:
    terms = list(terms)
    if not terms:
        return "0D"
    while len(terms) > 1:
        terms = [f"({terms[i]} + {terms[i + 1]})" if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def any_true(conditions: Sequence[str]) -> str:
    """OR of conditions, null-safe (null counts as false)."""
    return " OR ".join(f"coalesce({c}, false)" for c in conditions) or "false"
