"""Column expressions for sentiment scores.

A score is represented as two integers, ``n_matches`` and ``total_rating``. They sum exactly in any order
and across batches, and division is deferred to the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

POLARITIES = ("positive", "negative", "neutral")


def score_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum a group's scores into one score."""
    return [F.sum(name).alias(name) for name in ("n_matches", "total_rating")]


def mean_rating() -> Column:
    """Return a row's mean rating, or null if it has no matches."""
    return try_divide("total_rating", "n_matches").alias("rating")


def pooled_mean_rating() -> Column:
    """Return the mean rating aggregated over all matches in a group, or null if there are none."""
    return try_divide(F.sum("total_rating"), F.sum("n_matches")).alias("rating")


def polarity(rating: Column) -> Column:
    """Return the polarity label for a rating's sign, or ``unscored`` if the rating is null."""
    return (
        when(rating > 0, "positive")
        .when(rating < 0, "negative")
        .when(rating == 0, "neutral")
        .otherwise("unscored")
    )


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half up to one decimal place, or null if ``total`` is zero."""
    return F.round(try_divide(part * 100, total), 1)
