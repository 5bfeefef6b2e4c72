"""Number parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(col: Column) -> Column:
    """Text to DOUBLE when it is a finite decimal number, else null (never an error)."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """Text to an integer type when it is an optional sign and digits and fits, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def java_double_text(col: Column) -> Column:
    """A DOUBLE as text in the JVM's double format: ``6000.0``, ``123.45``, ``1.0E7``, ``2.5E-4``.

    Spark's cast of a DOUBLE to STRING already produces this format.
    """
    return col.cast("double").cast("string")
