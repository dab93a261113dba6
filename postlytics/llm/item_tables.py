"""Counting the items of all texts, such as their words, and adding up a table's weights over each text's items."""

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    size,
    struct,
    zeroifnull,
)

from postlytics.llm.batches import Batches, to_list_array, map_batches, iter_text_chunks
from postlytics.plans.scratch import materialize

_COUNTS_PER_TASK = 1 << 20
_LOOKUP_PORTION_BYTES = 3 << 20
_LEVELS_PER_DOUBLING = 8


class Itemizer(NamedTuple):
    """``split`` gives the items of some texts in a row, and how many each text has, which is at least one."""

    item_type: str
    split: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]


def count_items(texts: DataFrame, itemizer: Itemizer) -> DataFrame:
    """Every ``item`` of the binary column ``text``, and its ``count`` in the rows that are marked as ``training``."""

    def added_up(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("item", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"item": sums["item"], "count": sums["count_sum"]})

    def count(batches: Batches) -> Iterator[list]:
        tables = []
        for rows, portion in iter_text_chunks(batches):
            marks = rows["training"].to_pylist()
            for training in set(marks):
                items, _ = itemizer.split(
                    [text for text, mark in zip(portion, marks) if mark == training]
                )
                distinct, counts = items.value_counts().flatten()
                tables.append(
                    pa.table(
                        {"item": distinct, "count": pc.multiply(counts, int(training))}
                    )
                )
            if sum(map(len, tables[1:])) > _COUNTS_PER_TASK:
                tables = [added_up(tables)]
                if len(tables[0]) > _COUNTS_PER_TASK:
                    yield from (batch.columns for batch in tables.pop().to_batches())
        if tables:
            yield from (batch.columns for batch in added_up(tables).to_batches())

    counted = map_batches(
        texts.select("training", "text"),
        count,
        f"item {itemizer.item_type}, count long",
    )
    # The tasks have combined their own counts already, so the rows go straight to the shuffle.
    return (
        counted.repartition("item").groupBy("item").agg(F.sum("count").alias("count"))
    )


def _collect_most_frequent(table: DataFrame, limit: int) -> pa.Table:
    """Fetch at most ``limit`` items with the highest counts. A histogram finds the cut, so nothing is sorted."""
    level = floor(_LEVELS_PER_DOUBLING * log2(col("count") + 1))
    levels = sorted(table.groupBy(level).count().collect(), reverse=True)
    too_many = (
        each
        for (each, _), total in zip(levels, accumulate(n for _, n in levels))
        if total > limit
    )
    return (
        table.filter(level > next(too_many, -1))
        .select("item", "weight")
        .toArrow()
        .combine_chunks()
    )


def sum_weights(
    texts: DataFrame, tables: Mapping[str, tuple[Itemizer, DataFrame]], n_common: int
) -> DataFrame:
    """Look up the items of every text in stored tables of ``item``, ``count`` and ``weight``.

    Returns ``doc_id`` and, under each table's name, a struct of ``n_items``, the ``n_found`` of them that the table
    has, and their total ``weight``. At most ``n_common`` items of each table are broadcast. That answers most
    occurrences on the spot and leaves no hot key to the join, which answers all others.
    """
    heads = {
        name: _collect_most_frequent(table, n_common)
        for name, (_, table) in tables.items()
    }
    shared_heads = texts.sparkSession.sparkContext.broadcast(heads)
    itemizers = {name: itemizer for name, (itemizer, _) in tables.items()}

    def look_up(name: str, portion: list[bytes]) -> tuple:
        head, (items, n_items) = shared_heads.value[name], itemizers[name].split(
            portion
        )
        at = pc.index_in(items, head["item"]).fill_null(-1).to_numpy()
        firsts = np.cumsum(n_items) - n_items
        rare = np.flatnonzero(at < 0)
        weight = np.add.reduceat(np.append(head["weight"].to_numpy(), 0)[at], firsts)
        return (
            n_items,
            weight,
            to_list_array(
                items.take(rare),
                np.diff(np.searchsorted(rare, firsts), append=len(rare)),
            ),
        )

    def answer_common(batches: Batches) -> Iterator[tuple]:
        for rows, portion in iter_text_chunks(batches, _LOOKUP_PORTION_BYTES):
            yield rows["doc_id"], *(
                column for name in itemizers for column in look_up(name, portion)
            )

    schema = "doc_id long" + "".join(
        f", {name}_n long, {name}_weight double, {name}_rare array<{itemizer.item_type}>"
        for name, itemizer in itemizers.items()
    )
    partial = map_batches(texts.select("doc_id", "text"), answer_common, schema)
    # The row numbers are written down so that a retried task cannot deal them out differently.
    partial = materialize(
        partial.withColumn("row", monotonically_increasing_id()), "partial-sums"
    )

    rows = partial.withColumns(
        {f"{name}_rare": size(f"{name}_rare") for name in tables}
    )
    for name, (_, table) in tables.items():
        rare_items = partial.select("row", explode(f"{name}_rare").alias("item"))
        found = (
            rare_items.join(table, "item")
            .groupBy("row")
            .agg(F.count("*").alias("n"), F.sum("weight").alias("sum"))
        )
        sums = struct(
            col(f"{name}_n").alias("n_items"),
            (col(f"{name}_n") - col(f"{name}_rare") + zeroifnull("n")).alias("n_found"),
            (col(f"{name}_weight") + zeroifnull("sum")).alias("weight"),
        )
        rows = rows.join(found, "row", "left").withColumn(name, sums).drop("n", "sum")
    return rows.select("doc_id", *tables)
