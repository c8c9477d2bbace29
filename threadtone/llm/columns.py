"""Shared helpers for sanitizing input text and adding result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8


def to_valid_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add struct fields as top-level columns. Spark evaluates a batch UDF once, even if referenced repeatedly."""
    return df.withColumns({name: struct[name] for name in field_names})
