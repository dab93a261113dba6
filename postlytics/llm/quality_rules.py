"""Document-level quality rules and host-level blocking. Uses only native Spark expressions, with no Python UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from postlytics.llm.columns import extract_host, let, unpack_rows, text_or_empty
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.scratch import materialize

_WINDOW_WORDS = 3
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.5
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5
    # A host is blocked only if its failure rate is this many standard deviations above the corpus mean.
    host_evidence: float = 2.0


def add_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and failure flags to each document, replacing any columns with the same names.

    Words are split on ASCII whitespace. Null or empty text has no words and fails. Long text is not truncated.

    - ``n_words``: word count; ``word_chars``: total code points in those words
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text
    - ``base_failed``: too short or too repetitive; ``failed``: ``base_failed`` or any other threshold exceeded
    """
    text = text_or_empty()
    words = array_remove(split(text, r"\s+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # A generator keeps Spark from copying the whole computation into every expression that uses a metric.
    metrics = inline(zip_with(array(words), array(lines), compute_metrics))
    metrics_df = docs.select(struct("*").alias("row"), metrics)
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_dup_line_share * col("n_lines"))
        | (col("word_chars") > rules.max_mean_word_length * n_words)
    )
    counts = {name: col(name) for name in metrics_df.columns[1:]}
    return unpack_rows(metrics_df, **counts, base_failed=base_failed, failed=failed)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, in O(n log n).

    Each window's hash and position are packed into a long and sorted to find candidate duplicates. Only those
    candidates are then sorted by their words, so hash collisions do not affect the result.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def to_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda total, n: total + n)

    all_starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    hashed = transform(
        all_starts,
        lambda start: shiftleft(F.hash(*get_window(start)).cast("long"), 32) + start,
    )
    candidates = _items_with_duplicate_keys(
        hashed, lambda packed: shiftright(packed, 32)
    )
    windows = transform(
        candidates,
        lambda packed: to_window_struct(packed.bitwiseAND(0x7FFFFFFF).cast("int")),
    )
    repeated = _items_with_duplicate_keys(windows, lambda entry: entry["words"])
    return when(
        size(words) > _WINDOW_WORDS, let(sort_array(repeated["start"]), count_covered)
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength (alpha + beta).

    Uses the beta-binomial method of moments (Kleinman, 1973). Less overdispersion gives a stronger prior.
    """
    n = col("n_docs").cast("double")
    failures = col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = squared_rates - n_docs * mean**2 - (n_hosts - 1) * variance
    max_overdispersion = (n_docs - squared_sizes / n_docs - (n_hosts - 1)) * variance
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, max_strength
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules(), url_col: str = "source"
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_blocked`` for each ``host``."""
    hosts = (
        metrics_df.groupBy(extract_host(col(url_col)).alias("host"))
        .agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
        .filter(col("host").isNotNull())
    )
    hosts = materialize(hosts, "hosts")
    mean, strength = fit_beta_prior(hosts)
    posterior_strength = col("n_docs") + strength
    rate = (col("n_failed") + mean * strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    blocked = (rate > rules.max_host_failure_rate) & (
        rate - rules.host_evidence * stddev > mean
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": blocked})


def add_host_verdicts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules(), url_col: str = "source"
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_blocked`` and ``kept`` to the output of :func:`add_quality_metrics`.

    A document is kept if it passes every rule and its host is not blocked. ``url_col`` names a column of URLs or
    domains; a row without one gets a null rate and is evaluated on the document rules alone. Duplicate rows are
    counted separately. The input is materialised once, so drop the text first unless it is needed downstream.
    Other columns pass through unless they share a name with an output column. Empty input returns no rows.
    """
    metrics_df = materialize(metrics_df, "measured")
    verdicts = evaluate_hosts(metrics_df, rules, url_col).select(
        "host", "host_failure_rate", "host_blocked"
    )
    rows = metrics_df.select(
        struct("*").alias("row"), extract_host(col(url_col)).alias("host")
    )
    blocked = coalesce("host_blocked", lit(False))
    return unpack_rows(
        rows.join(broadcast_if_small(verdicts), "host", "left"),
        host_failure_rate=col("host_failure_rate"),
        host_blocked=blocked,
        kept=~col("row.failed") & ~blocked,
    )
