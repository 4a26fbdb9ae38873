"""Helpers for building SQL expressions."""

from __future__ import annotations

import json


def let_expr(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in named bindings that are evaluated once per row. A binding can reference earlier ones.

    Without a binding, an array inlined in a lambda would be rebuilt for every element.
    """
    for name, value in reversed(bindings.items()):
        # Avoid [0]: it recomputes its data type for every row, in time exponential in the number of bindings.
        body = f"element_at(transform(array({value}), {name} -> {body}), 1)"
    return body


def constant_expr(value: list | dict, data_type: str) -> str:
    """Convert a nested Python value of any size to SQL that Spark constant-folds into a single literal."""
    return f"from_json({string_literal(json.dumps(value, separators=(',', ':')))}, '{data_type}', map('mode', 'FAILFAST'))"


def double_literal(value: float) -> str:
    """Format any float as a SQL double without losing precision."""
    return f"double('{float(value)!r}')"


def string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are also escaped to prevent ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
