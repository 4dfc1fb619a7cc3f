"""Rendering values as text, the way keys and messages need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern used for every time rendered into a key or a message.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def time_text(col: Column | str) -> Column:
    """Whole-second text of a timestamp, e.g. ``2019-10-01 07:05:09``."""
    return F.date_format(col, TIME_TEXT)


def plain_number_text(col: Column | str) -> Column:
    """Plain decimal text of a number, all its digits and no exponent (10.0 -> '10', 1e-11 -> '0.00000000001').

    Spark prints the shortest text that identifies a double. Where that has an exponent, the decimal
    point is moved in the text, so different numbers never get the same text. Zero has no sign.
    """
    number = F.col(col) if isinstance(col, str) else col
    text = F.when(number == 0, "0").otherwise(number.cast("string"))
    sign, whole, fraction, exponent = (
        F.regexp_extract(text, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", i) for i in range(1, 5))
    shift = F.coalesce(exponent.try_cast("int"), F.lit(0))
    digits = F.rpad(fraction, F.greatest(shift, F.length(fraction)), F.lit("0"))
    moved = F.when(shift < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), whole, fraction)).otherwise(
        F.concat(whole, F.substr(digits, F.lit(1), shift), F.lit("."), F.substr(digits, shift + 1)))
    plain = F.when(exponent != "", F.concat(sign, moved)).otherwise(text)
    return F.regexp_replace(plain, r"(\.[0-9]*[1-9])0+$|\.0*$", "$1")


def decimal_text(col: Column | str, precision: int = 18, scale: int = 3) -> Column:
    """Fixed-scale text, e.g. 2.5 -> '2.500'."""
    fixed = F.col(col) if isinstance(col, str) else col
    return fixed.cast(f"decimal({precision},{scale})").cast("string")
