"""Conversions between probabilities and log-odds."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log


def to_log_odds(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(probability / (1 - probability))


def to_probability(log_odds: Column) -> Column:
    """Convert log-odds of any magnitude to a probability."""
    return 1 / (1 + exp(-log_odds))
