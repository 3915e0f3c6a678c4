"""Text of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(c: Column) -> Column:
    """Plain decimal text of a double with all its digits ('12345678.5', '4.0', '0.000015').

    Spark writes an exponent from 1e7 and below 1e-3. Such numbers are read
    back as decimals that hold every digit a double can have. Those outside
    1e-20 to 1e26 keep their exponent.
    """
    text = c.cast("string")
    size = F.abs(c)
    exact = F.when(size >= 1, text.try_cast(T.DecimalType(38, 12)).cast("string")).when(
        size >= 1e-20, text.try_cast(T.DecimalType(38, 37)).cast("string")
    )
    plain = F.regexp_replace(F.regexp_replace(exact, r"0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
