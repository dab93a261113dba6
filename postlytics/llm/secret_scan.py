"""Finding and masking credentials. No Python runs in a task.

A rule's regular expression runs only on the documents that a trigram index names as its candidates. A rule
without mandatory trigrams runs on all.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    decode,
    encode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from postlytics.llm.columns import (
    ROW_KEY,
    pack_rows,
    let,
    row_key,
    unpack_rows,
    text_or_empty,
)
from postlytics.llm.trigram_query import MATCH_ALL, Query, trigram_query
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize
from postlytics.plans.shapes import with_column_once


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group ``secret_group`` has ``min_length`` characters.

    The pattern must not match the empty string. If both Java and Python accept it, it must mean the same to both.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """The inverted index for these lower-case trigrams: one row per ``trigram`` and ``ROW_KEY`` of a text with it."""
    listed = lit(sorted(trigrams)).cast("array<string>")
    present = let(
        lower(text_or_empty()),
        lambda text: F.filter(listed, lambda trigram: contains(text, trigram)),
    )
    return docs.select(*row_key(), explode(present).alias("trigram"))


def find_candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """The ``ROW_KEY`` of each text that meets a query, with a Boolean column for each of the named queries.

    Grouping the postings by document intersects all lists in one shuffle, in which no trigram is a hot key.
    """
    postings = trigram_postings(
        docs,
        {trigram for query in queries.values() for each in query for trigram in each},
    )

    def meets(query: Query) -> Column:
        every = (
            reduce(
                and_, (array_contains("trigrams", trigram) for trigram in sorted(each))
            )
            for each in query
        )
        return reduce(or_, every)

    return (
        postings.groupBy(ROW_KEY)
        .agg(collect_set("trigram").alias("trigrams"))
        .select(
            *ROW_KEY, *(meets(query).alias(name) for name, query in queries.items())
        )
        .filter(reduce(or_, map(col, queries), lit(False)))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of non-negative integers, in n log n steps by doubling the reach."""

    def reach_back(totals: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - reach), lit(0))),
        )

    return let(
        values,
        lambda v: aggregate(sequence(lit(0), floor(log2(size(v) + 1))), v, reach_back),
    )


def _verified_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans, or null if it has no match. Positions are sums of the lengths of matches and gaps."""

    def spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        secrets = (
            regexp_extract_all(text, lit(rule.pattern), rule.secret_group)
            if rule.secret_group
            else matches
        )
        located = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rule"),
                end.alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        )
        passing = zip_with(
            located,
            secrets,
            lambda span, secret: when(length(secret) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(passing))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add the column ``secrets``, or replace it: the spans (``start``, ``rule``, ``end``, ``kind``) in that order.

    A span is a whole match, in code points and without its end; ``rule`` is the rule's place in the list. Each
    rule takes its matches from the left without overlap, and spans of different rules may overlap. A null or
    empty text has none. Every row is answered, whether or not its id is null or repeated. Texts of any length are
    read whole, other columns pass through, and an empty table gives no rows.
    """
    queries = {
        f"rule_{rank}": trigram_query(rule.pattern) for rank, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != MATCH_ALL}
    found = materialize(find_candidates(docs, indexed), "secret-candidates")
    rows = pack_rows(docs).join(broadcast_if_small(found), ROW_KEY, "left")
    by_rule = (
        when(
            col(name) if name in indexed else lit(True),
            _verified_spans(col("row.text"), rule, rank),
        )
        for rank, (name, rule) in enumerate(zip(queries, rules))
    )
    spans = sort_array(flatten(array_compact(array(*by_rule))))
    return unpack_rows(with_column_once(rows, "secrets", spans), secrets=col("secrets"))


def masked_text(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """The text with each run of overlapping or touching ``secrets`` replaced by ``mask``. Null stays null."""

    def kept_parts(wide: Column, covered_to: Column) -> Column:
        def part_after(end: Column, i: Column) -> Column:
            next_start = get(secrets, i + 1)["start"]
            n_bytes = coalesce(4 * (next_start - end), octet_length(wide))
            part = concat(
                lit(mask.encode("utf-32-be")), substring(wide, 4 * end + 1, n_bytes)
            )
            return when(n_bytes > 0, decode(part, "UTF-32"))

        return transform(covered_to, part_after)

    # With four bytes for each character, cutting out a part takes no scan from the start of the text.
    rest = zip_with(
        array(encode(text, "UTF-32")),
        array(_prefix_scan(secrets["end"], greatest)),
        kept_parts,
    )[0]
    return when(
        size(secrets) > 0, concat_ws("", left(text, secrets[0]["start"]), rest)
    ).otherwise(text)
