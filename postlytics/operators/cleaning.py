"""Flatten and filter nested posts into the clean dataset used by every report."""

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from postlytics.functions.text import has_ascii_letter_or_digit, is_longer_than
from postlytics.functions.times import parse_created_at
from postlytics.plans.shapes import with_column_once


@dataclass(frozen=True)
class SpamRules:
    """Spam filter thresholds. All bounds are exclusive and are evaluated per post, not per author."""

    min_statuses: int = 50
    min_ratio: float = 0.01
    min_length: int = 10
    max_hashtags: int = 10

    def conditions(self) -> dict[str, Column]:
        """Return predicates on flattened posts, keyed by rule name. A null result counts as a failure."""
        return {
            "statuses": col("statuses_count") > self.min_statuses,
            "ratio": follow_ratio() > self.min_ratio,
            "length": is_longer_than("text", self.min_length),
            "hashtags": coalesce(array_size("hashtags") < self.max_hashtags, lit(True)),
        }


DEFAULT_RULES = SpamRules()


def follow_ratio() -> Column:
    """Return the ratio of accounts followed to followers, or null for an account with no followers."""
    return try_divide("friends_count", "followers_count")


def _content_conditions() -> dict[str, Column]:
    return {name: has_ascii_letter_or_digit(name) for name in ("text", "location")}


def is_clean(rules: SpamRules = DEFAULT_RULES) -> Column:
    """Return a predicate that checks whether a flattened post passes all cleaning rules."""
    return reduce(and_, (rules.conditions() | _content_conditions()).values())


def flatten_posts(posts_df: DataFrame) -> DataFrame:
    """Flatten the ``user`` and ``entities`` structs into top-level columns. Rows and other columns are unchanged."""
    return posts_df.select(
        *(name for name in posts_df.columns if name not in ("user", "entities")),
        "user.*",
        "entities.*"
    )


def remove_spam(flat_df: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Keep posts that pass the status count, follow ratio, text length and hashtag count thresholds."""
    return flat_df.filter(reduce(and_, rules.conditions().values()))


def drop_blank_posts(flat_df: DataFrame) -> DataFrame:
    """Keep posts whose text and location each contain an ASCII letter or digit."""
    return flat_df.filter(reduce(and_, _content_conditions().values()))


def clean_posts(posts_df: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """Flatten nested posts and apply all cleaning rules, without modifying values or deduplicating."""
    return drop_blank_posts(remove_spam(flatten_posts(posts_df), rules))


def with_created(posts_df: DataFrame) -> DataFrame:
    """Add ``created``: ``created_at`` in epoch seconds, or null if it cannot be parsed."""
    return with_column_once(posts_df, "created", parse_created_at("created_at"))


def filter_dated_posts(posts_df: DataFrame) -> DataFrame:
    """Keep posts with a parseable ``created_at`` and add it as ``created``, in epoch seconds."""
    return with_created(posts_df).filter(col("created").isNotNull())


def cleaning_funnel(flat_df: DataFrame, rules: SpamRules = DEFAULT_RULES) -> DataFrame:
    """For each rule in order, count the posts that fail it, fail only it, fail it first, and remain after it.

    Each post's failures are encoded as a bitmask, so a single aggregation computes all counts.
    """
    conditions = rules.conditions() | _content_conditions()
    failure_bits = (
        when(condition, 0).otherwise(1 << step)
        for step, condition in enumerate(conditions.values())
    )
    failure_mask = col("failed")

    def build_step_counts(step: int, rule: str) -> Column:
        rule_bit = 1 << step
        cumulative_mask = (2 << step) - 1
        return struct(
            lit(step + 1).alias("step"),
            lit(rule).alias("rule"),
            count_if(failure_mask.bitwiseAND(rule_bit) != 0).alias("n_failing"),
            count_if(failure_mask == rule_bit).alias("n_only"),
            count_if(failure_mask.bitwiseAND(cumulative_mask) == rule_bit).alias(
                "n_dropped"
            ),
            count_if(failure_mask.bitwiseAND(cumulative_mask) == 0).alias("n_left"),
        )

    steps = array(
        *(build_step_counts(step, rule) for step, rule in enumerate(conditions))
    )
    return (
        flat_df.select(reduce(add, failure_bits).alias("failed"))
        .agg(steps.alias("steps"))
        .select(inline("steps"))
    )
