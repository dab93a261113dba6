"""Text-free page outlines with just enough information to infer a template and identify the article text.

Each token has an id that is deterministic across tasks: a hash of its path and text, negative for text tokens.
Pages with the same ``layout`` differ only in text that cannot be part of the template, so one can represent them all.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    collect_list,
    concat_ws,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from xxhash import xxh3_64_intdigest

from postlytics.llm.batches import Batches, map_batches
from postlytics.llm.html_tokens import CLOSE, OPEN, Markings, Role, Token, tokenize

# Sentinel token id for entries that apply to the root or to the host as a whole.
ROOT_ID = 0

_OUTLINE_SCHEMA = "markup string, tokens array<long>, times array<int>, sizes array<int>, linked array<int>"


def sha256_digest(*columns: str) -> Column:
    """Return the binary SHA-256 digest of the space-separated column values."""
    return unhex(sha2(concat_ws(" ", *columns), 256))


def split_into_cohorts(batches: Batches, cohort_pages: int) -> Batches:
    """Split batches into slices of at most ``cohort_pages`` rows."""
    return (
        batch.slice(offset, cohort_pages)
        for batch in batches
        for offset in range(0, len(batch), cohort_pages)
    )


def _build_outline(html: str) -> tuple:
    root = Role()
    page = tokenize(html, root)
    role_ids = {root: ROOT_ID}
    markup = []
    token_ids = []
    for role, value in page.tokens:
        if value == OPEN:
            entry = (role.tag, role.name, role.furniture)
            if role not in role_ids:
                role_ids[role] = (
                    xxh3_64_intdigest(ascii(entry).encode(), role_ids[role.parent]) >> 1
                )
            markup.append(entry)
            token_ids.append(role_ids[role])
        elif value == CLOSE:
            markup.append(CLOSE)
            token_ids.append(role_ids[role] ^ 1)
        else:
            markup.append("")
            token_ids.append(~(xxh3_64_intdigest(value.encode(), role_ids[role]) >> 1))
    counts = Counter(token_ids)
    return (
        json.dumps(markup, separators=",:"),
        token_ids,
        [counts.pop(token_id, 0) for token_id in token_ids],
        *page.text_sizes(),
    )


def distinct_outlines(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Return one row per distinct ``page``, with its ``host`` and the outline of its ``html``.

    ``times`` holds a token's count in the page at its first occurrence, and 0 at later ones. ``sizes`` and
    ``linked`` hold the total and link character counts of each text token.
    """

    def build_outlines(batches: Batches) -> Iterator[list]:
        for cohort in split_into_cohorts(batches, cohort_pages):
            distinct_rows = dict.fromkeys(zip(*cohort.to_pydict().values()))
            yield list(
                zip(
                    *(
                        (page, host, *_build_outline(html))
                        for page, host, html in distinct_rows
                    )
                )
            )

    return map_batches(
        pages.select("page", "host", "html"),
        build_outlines,
        f"page binary, host long, {_OUTLINE_SCHEMA}",
    ).distinct()


def outline_to_tokens(markup: str, token_ids: Sequence[int], root: Role) -> list[Token]:
    """Reconstruct the tokens of an outline, using each text token's id as a placeholder for its content."""
    tokens, role = [], root
    for entry, token_id in zip(json.loads(markup), token_ids):
        if entry == CLOSE:
            tokens.append((role, CLOSE))
            role = role.parent
        elif entry:
            tag, name, is_boilerplate = entry
            role = role.child(
                tag, Markings(name, is_boilerplate, hidden=is_boilerplate)
            )
            tokens.append((role, OPEN))
        else:
            tokens.append((role, str(token_id)))
    return tokens


def with_token_entries(
    layouts: DataFrame, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add to each layout a JSON array of the ``lookup`` rows that match it on ``host`` and ``token``."""
    layout_tokens = layouts.select(
        "layout", "host", explode(array_union("tokens", lit([ROOT_ID]))).alias("token")
    )
    entries_json = to_json(collect_list(struct(*lookup.drop("host").columns))).alias(
        output_col
    )
    layout_entries = (
        layout_tokens.join(lookup, ["host", "token"])
        .groupBy("layout")
        .agg(entries_json)
    )
    return layouts.join(layout_entries, "layout", "left").fillna({output_col: "[]"})
