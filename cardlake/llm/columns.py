"""Column expression helpers shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, transform, translate

Text = Column | str
"""A string column or its name."""


def null_to_empty(text: Text) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Text) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct passes through a generator, so it is evaluated once per row regardless of downstream filters.
    """
    temp_name = unique_column_name(df, "fields")
    with_struct_df = df.select("*", explode(array(struct_col)).alias(temp_name))
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
