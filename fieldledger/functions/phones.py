"""Phone numbers as text keys."""

from pyspark.sql import Column


def digits_text(number: Column) -> Column:
    """A numeric phone (bigint) as decimal digits; null stays null."""
    return number.cast("string")
