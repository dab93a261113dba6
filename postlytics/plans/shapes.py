"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how many filters reference it.

    Predicate pushdown inlines a projected expression into every filter condition that uses it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their row number in a ``rank`` column.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles at
    most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
