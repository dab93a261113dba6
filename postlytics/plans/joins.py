"""Join helpers that handle skewed keys and tables too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import BinaryType, StringType

from postlytics.plans.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 2_000
MIN_HOT_ROWS = 1_000

_ROW_OVERHEAD_BYTES = 32


def fits_broadcast_expr(table: DataFrame) -> Column:
    """Build an aggregate expression that checks whether a table of scalar columns is small enough to broadcast."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return coalesce(F.sum(row_bytes) <= MAX_BROADCAST_BYTES, lit(True))


def fits_broadcast(table: DataFrame) -> bool:
    """Evaluate :func:`fits_broadcast_expr` in a separate pass over the table."""
    return table.agg(fits_broadcast_expr(table)).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast the right side of a join if it is small enough; otherwise materialize it for a shuffle join.

    A large table is materialized first because adaptive query execution splits skewed partitions in a
    shuffle join only when neither side comes directly from an aggregation.
    """
    return (
        broadcast(table) if fits_broadcast(table) else materialize(table, "join-side")
    )


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join on the right side so that neither side is broadcast, regardless of estimated size.

    A broadcast is collected on the driver again for every action. Spark chooses to broadcast based on
    compressed file size, which is only a fraction of the driver memory required.
    """
    return table.hint("merge")


def left_join_skewed(
    rows: DataFrame, table: DataFrame, key: str, weight: str
) -> DataFrame:
    """Left-join ``table``, which has one row per ``key``, to ``rows``, whose join keys may be skewed.

    ``table[weight]`` is the row count for each key. The top ``HOT_KEYS`` keys with at least ``MIN_HOT_ROWS``
    rows use a bounded broadcast join, so no remaining key holds a large share of the rows. Only the
    remaining rows with a non-null key are shuffled. This requires scanning ``rows`` twice.
    """
    lookup = table.drop(weight)
    top_keys = (
        table.filter(col(weight) >= MIN_HOT_ROWS)
        .orderBy(desc(weight), key)
        .limit(HOT_KEYS)
    )
    hot_lookup = top_keys.select(key, struct(*lookup.columns).alias("_hot")).filter(
        col(key).isNotNull()
    )
    joined = rows.join(broadcast(hot_lookup), key, "left")
    is_resolved = col("_hot").isNotNull() | col(key).isNull()
    value_cols = [name for name in lookup.columns if name != key]
    resolved = joined.filter(is_resolved).select(
        *rows.columns, *(col("_hot")[name].alias(name) for name in value_cols)
    )
    return resolved.unionByName(
        joined.filter(~is_resolved).drop("_hot").join(lookup, key, "left")
    )
