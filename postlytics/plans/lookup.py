"""Look up every word of a post in a lookup table, keeping one row per post."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from postlytics.plans.scratch import materialize

MAX_INLINE_WORDS = 50_000
MAX_INLINE_BYTES = 4 << 20


class WordLookup:
    """A lookup table that maps each unique, non-null ``word`` to its ``entry``.

    Exploding posts into words, joining and regrouping shuffles every post. A table within the inline
    limits above is embedded in the plan as a literal instead, which makes the lookup a plain
    projection that also supports streaming. Larger tables fall back to the join, which is batch-only.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("word", "entry")
        self._shelves = _collect_buckets_if_small(self._entries)

    @property
    def is_inline(self) -> bool:
        """Whether :meth:`attach` is a projection, and can therefore be applied to a stream."""
        return self._shelves is not None

    def attach(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        """Add the array column ``name`` with the entry for each of ``words``, or null for unmatched words."""
        if not self.is_inline:
            return self._attach_by_join(rows, words, name)
        bucket_type = MapType(StringType(), self._entries.schema["entry"].dataType)
        buckets = from_json(lit(json.dumps(self._shelves)), ArrayType(bucket_type))

        def get_entry(word: Column) -> Column:
            return get(buckets, pmod(F.hash(word), lit(len(self._shelves))))[word]

        return rows.withColumn(name, transform(words, get_entry))

    def _attach_by_join(self, rows: DataFrame, words: Column, name: str) -> DataFrame:
        # Materialize the nondeterministic row ids so that a task retry cannot reassign them.
        with_row_ids = materialize(
            rows.withColumn("_row", monotonically_increasing_id()), "numbered"
        )
        matches = (
            with_row_ids.select("_row", posexplode(words).alias("position", "word"))
            .join(materialize(self._entries, "word-list"), "word")
            .groupBy("_row")
            .agg(
                map_from_entries(collect_list(struct("position", "entry"))).alias(
                    "_listed"
                )
            )
        )
        entries = transform(words, lambda _, position: col("_listed")[position])
        return (
            with_row_ids.join(matches, "_row", "left")
            .withColumn(name, entries)
            .drop("_row", "_listed")
        )


def _collect_buckets_if_small(entries: DataFrame) -> list[dict] | None:
    """Collect the entries into hash buckets, or return ``None`` if they exceed the inline limits.

    Spark map lookups are linear scans, so one large map would be slow.
    """
    json_expr = to_json(
        collect_list(struct(F.hash("word").alias("hash"), "word", "entry"))
    )
    fits_inline = (count("*") <= MAX_INLINE_WORDS) & (
        octet_length(json_expr) <= MAX_INLINE_BYTES
    )
    entries_json = (
        entries.limit(MAX_INLINE_WORDS + 1).agg(when(fits_inline, json_expr)).first()[0]
    )
    if entries_json is None:
        return None
    items = sorted(json.loads(entries_json), key=lambda item: item["word"])
    buckets = [{} for _ in range(len(items) + 1)]
    for item in items:
        buckets[item["hash"] % len(buckets)][item["word"]] = item["entry"]
    return buckets
