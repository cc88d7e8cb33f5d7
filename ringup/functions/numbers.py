"""Division with half-even rounding.

Scores are compared after rounding and ties are kept, so an error in the last digit changes which
transactions match. Both functions therefore resolve halfway cases using the exact quotient.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, try_divide


def count_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts to two decimal places, as a double. Scaling first keeps halfway cases exact in binary."""
    return rint(try_divide(numerator * 100.0, denominator)) / 100


def divide_by_count(amount: Column, count: Column, scale: int) -> Column:
    """Divide a non-negative decimal by a positive count, rounding to ``scale`` decimal places.

    Spark keeps only six places when dividing high-precision decimals, so rounding uses the remainder.
    """
    scaled = amount * 10**scale
    remainder = scaled % count
    quotient = ((scaled - remainder) / count).cast("decimal(28,0)")
    should_round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("int")) * lit(Decimal(1).scaleb(-scale))
