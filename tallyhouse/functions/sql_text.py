"""Helpers for building SQL fragments.

Expressions that are rebuilt on every load are written as SQL: the whole expression takes one JVM call,
whereas a ``Column`` tree takes several per node.
"""

from collections.abc import Iterable


def sql_in(expression: str, values: Iterable[int]) -> str:
    """Build an ``IN`` predicate that tests ``expression`` against the integer ``values``."""
    return f"{expression} IN ({', '.join(f'{value:d}' for value in values)})"


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
