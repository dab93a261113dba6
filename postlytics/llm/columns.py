"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    trim,
    xxhash64,
)

ROW_KEY = ["key_id", "key_text"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, a join key that matches results to texts even with null or duplicate ids."""
    return [
        coalesce("doc_id", lit(0)).cast("long").alias("key_id"),
        xxhash64(text_or_empty()).alias("key_text"),
    ]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and pack all input columns into a ``row`` struct to avoid column name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and add the result columns, replacing any input columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in results.items())
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def extract_host(url: Column) -> Column:
    """Extract the lower-case host from a URL or bare hostname, or null if there is none."""
    pattern = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
    return nullif(regexp_extract(lower(trim(url)), pattern, 1), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
