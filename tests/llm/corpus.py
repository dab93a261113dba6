"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri ve do pa é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\x0c\r",
    "one",
    "Two words",
    "a a a a a a",
    "  Leading and  double spaces, and a trailing one ",
    "no break space \x1f \x85 and a NUL \x00 too",
    "İSTANBUL Straße ΟΔΟΣ K ﬁne é ́x",
    "日本語のテキスト 😀😀 ﻿ ▁marks▁ <s> <|endoftext|> x<|startoftext|>y",
    "İ. aİb, é. x'. it's' <|endoftext|>. \u095c. word?!",
    "same line\nsame line\r\nsame line\n\n \nsame line",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(100, long_text_words)),
        (101, generate_text(101, 80)),
        (101, generate_text(101, 80)),
        (102, generate_text(102, 60)),
        (102, generate_text(103, 70)),
        (None, generate_text(104, 90)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows, clashing: str = "", n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, with an extra column for each name in ``clashing``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        n_partitions
    )
    return docs.withColumns({name: lit("extra") for name in clashing.split()})


def min_reachable_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        (
            new_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        != labels
    ).any():
        labels = new_labels
    return [
        min(
            {ids[row] for row in np.flatnonzero(labels == label)} - {None}, default=None
        )
        for label in labels
    ]
