"""Helpers for building columns from SQL expressions.

A plan written with SQL expressions needs one JVM call per column, whereas a tree of
``Column`` operators needs about a dozen calls per node.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The low 33 bits of monotonically_increasing_id hold the zero-based row index within the partition.
POSITION_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def named_exprs(**expressions: str) -> list[Column]:
    """Return one column per keyword argument, using the value as its SQL expression and the key as its alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression so that it is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references its column,
    but never inlines the output of a generator.
    """
    return f"explode(array({expression}))"
