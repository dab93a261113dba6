"""Infer each host's template from all of its pages, without collecting a host into a single task.

The template is a table mapping each ``host`` and ``token`` to a ``group`` (its equivalence class) and a ``place``
(its sort key within the class). A page contains either all tokens of a class or none, so classes can be validated
and split independently on each page.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from postlytics.llm.batches import Batches, map_batches
from postlytics.llm.html_tokens import Role
from postlytics.llm.page_outlines import (
    sha256_digest,
    outline_to_tokens,
    with_token_entries,
)
from postlytics.llm.page_template import Template
from postlytics.plans.scratch import IterationState, materialize

_TOKEN_KEY = ["host", "token"]


class Layout:
    """A parsed layout row: its ``tokens``, their ``ids``, and the subset of the host's ``template`` they use."""

    def __init__(self, row: Mapping):
        self.root = Role()
        self.tokens = outline_to_tokens(row["markup"], row["tokens"], self.root)
        self.ids = dict(zip(self.tokens, row["tokens"]))
        tokens_by_id = dict(zip(row["tokens"], self.tokens))
        classes = defaultdict(list)
        for entry in sorted(
            json.loads(row["template"]),
            key=lambda entry: (entry["place"], entry["token"]),
        ):
            classes[entry["group"]].append(tokens_by_id[entry["token"]])
        self.template = Template(list(classes.values()))

    def repairs(self) -> Iterator[tuple[int, int | None, bool]]:
        """Yield (token id, new group or None, whether the page is in order) for each token of an invalid class."""
        out_of_order = self.template.out_of_order(self.tokens)
        if invalid := out_of_order or self.template.crossing(self.tokens):
            groups = {
                token: self.ids[part[0]]
                for part in self.template.weakened(invalid).classes
                for token in part
            }
            for class_idx in invalid:
                for token in self.template.classes[class_idx]:
                    yield self.ids[token], groups.get(token), not out_of_order


def infer_layouts(outlines: DataFrame, min_pages: int) -> tuple[DataFrame, DataFrame]:
    """Return the pages with their ``layout`` and text sizes, and the distinct layouts with their ``template``."""
    classes = _equivalence_classes(outlines, min_pages)
    pages = materialize(_with_layout(outlines, classes), "page-layouts")
    layouts = materialize(
        pages.select("layout", "host", "markup", "tokens").dropDuplicates(["layout"]),
        "layouts",
    )
    return pages.select("page", "layout", "sizes", "linked"), _with_valid_template(
        layouts, classes
    )


def _equivalence_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Group tokens into equivalence classes by a hash of their occurrence vectors.

    A text token must occur on at least ``min_pages`` pages and share its class with a tag. If a class has the same
    token order on all pages, summing each token's first positions preserves that order. Otherwise, the class is
    invalid in any order.
    """
    occurrences = outlines.select(
        "host", "page", posexplode(arrays_zip("tokens", "times")).alias("place", "use")
    )
    tokens = (
        occurrences.filter("use.times > 0")
        .groupBy("host", col("use.tokens").alias("token"))
        .agg(count("*"), bit_xor(xxhash64("page", "use.times")), F.sum("place"))
        .toDF(*_TOKEN_KEY, "n_pages", "group", "place")
    )
    is_tag = col("token") >= 0
    supported = materialize(
        tokens.filter(is_tag | (col("n_pages") >= min_pages)).drop("n_pages"),
        "host-tokens",
    )
    return materialize(
        supported.join(supported.filter(is_tag), ["host", "group"], "left_semi"),
        "token-classes",
    )


def _with_layout(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    text_tokens = outlines.select(
        "host", "page", posexplode("tokens").alias("at", "token")
    ).filter("token < 0")
    tokens_json = to_json(sort_array(collect_list(struct("at", "token")))).alias(
        "recurring"
    )
    recurring = (
        text_tokens.join(classes, _TOKEN_KEY, "left_semi")
        .groupBy("page")
        .agg(tokens_json)
    )
    return outlines.join(recurring, "page", "left").select(
        "page",
        sha256_digest("host", "markup", "recurring").alias("layout"),
        "host",
        "markup",
        "tokens",
        "sizes",
        "linked",
    )


def _with_valid_template(layouts: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a ``template`` to each layout, splitting out-of-order and then crossing classes until all are valid."""

    def find_repairs(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield list(
                zip(
                    *{
                        (row["host"], *repair)
                        for row in batch.to_pylist()
                        for repair in Layout(row).repairs()
                    }
                )
            )

    layout_state, repair_state, class_state = (
        IterationState(name) for name in ("templates", "repairs", "token-classes")
    )
    while True:
        fitted, _ = layout_state.save(with_token_entries(layouts, classes, "template"))
        candidates = map_batches(
            fitted, find_repairs, "host long, token long, part long, in_order boolean"
        ).distinct()
        repairs, metrics = repair_state.save(candidates, in_order=F.min("in_order"))
        if metrics["in_order"] is None:
            return fitted
        joined = classes.join(
            repairs.filter(col("in_order") == metrics["in_order"]), _TOKEN_KEY, "left"
        )
        group = (
            when(col("in_order").isNull(), col("group"))
            .otherwise(col("part"))
            .alias("group")
        )
        classes, _ = class_state.save(
            joined.select(*_TOKEN_KEY, group, "place").filter(col("group").isNotNull())
        )
