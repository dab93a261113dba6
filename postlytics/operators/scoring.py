"""Score posts by matching their tokens against the lexicon.

A *match* pairs a token of a post with a lexicon row that has exactly that word and a rating. There is
no stemming or negation handling, punctuation prevents a match, and a word listed twice matches twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from postlytics.functions.text import tokens, split_into_words
from postlytics.plans.joins import broadcast_if_small
from postlytics.plans.lookup import WordLookup


def split_words(clean_posts: DataFrame) -> DataFrame:
    """Split each post's text on single spaces into ``words``, keeping ``id`` and ``screen_name``."""
    return clean_posts.select("id", "screen_name", split("text", " ").alias("words"))


def explode_words(tokenized: DataFrame) -> DataFrame:
    """Explode ``words`` into one lowercase word per row, keeping duplicates and empty strings."""
    return tokenized.select(
        "id", "screen_name", explode("words").alias("word")
    ).withColumn("word", lower("word"))


def rate_words(post_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join each word to every matching lexicon row, adding that row's ``rating``, even if null."""
    return post_words.join(broadcast_if_small(lexicon), "word").select(
        *post_words.columns, "rating"
    )


def word_scores(lexicon: DataFrame) -> DataFrame:
    """Compute the ``n_matches`` and ``total_rating`` that one occurrence of each rated word adds to a score."""
    rated = lexicon.dropna(subset=["word", "rating"])
    return rated.groupBy("word").agg(
        count("*").alias("n_matches"), F.sum("rating").alias("total_rating")
    )


class TokenScoreAggregator:
    """Sum the integer columns of a lookup table (one row per ``word``) over each post's tokens."""

    def __init__(self, scores: DataFrame):
        self._names = [name for name in scores.columns if name != "word"]
        self.lookup = WordLookup(
            scores.select("word", struct(*self._names).alias("entry"))
        )

    def __call__(self, posts: DataFrame) -> DataFrame:
        """Add the sum columns to each post; they are 0 when no token matches."""
        zero = struct(*(lit(0).cast("long").alias(name) for name in self._names))

        def add_entry(acc: Column, entry: Column) -> Column:
            return struct(
                *((acc[name] + entry[name]).alias(name) for name in self._names)
            )

        with_entries = self.lookup.attach(posts, tokens("text"), "_entries")
        sums = coalesce(aggregate(array_compact("_entries"), zero, add_entry), zero)
        return with_entries.select(*posts.columns, inline(array(sums)))


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each post's score as ``n_matches`` and ``total_rating``."""
    return TokenScoreAggregator(word_scores(lexicon))(posts)


def score_phrases(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``n_hits`` and ``total_rating`` using phrase-aware matching that ignores punctuation.

    Lexicon rows with the same sequence of words are merged into one entry with their mean rating.
    Matching is greedy from left to right, taking the longest entry at each position without overlaps,
    so "not good" is one hit and does not also count as "good".
    """
    entries = (
        lexicon.filter(col("rating").isNotNull())
        .groupBy(split_into_words("word").alias("words"))
        .agg(avg("rating").alias("rating"))
        .withColumn("length", array_size("words"))
        .filter(col("length") > 0)
    )
    longest_first = sort_array(
        collect_list(struct("length", "words", "rating")), asc=False
    )
    by_first_word = entries.groupBy(get("words", 0).alias("word")).agg(
        longest_first.alias("entry")
    )

    def build_state(next_word: Column, n_hits: Column, total: Column) -> Column:
        return struct(
            next_word.alias("next_word"),
            n_hits.alias("n_hits"),
            total.alias("total_rating"),
        )

    def find_longest_match(candidates: Column, position: Column) -> Column:
        matches = F.filter(
            candidates,
            lambda entry: F.slice("_words", position + 1, entry["length"])
            == entry["words"],
        )
        return when(
            candidates.isNotNull(),
            struct(position.alias("position"), get(matches, 0).alias("entry")),
        )

    def accumulate_hit(acc: Column, hit: Column) -> Column:
        position, entry = hit["position"], hit["entry"]
        next_state = build_state(
            position + entry["length"],
            acc["n_hits"] + 1,
            acc["total_rating"] + entry["rating"],
        )
        return when(
            entry.isNotNull() & (position >= acc["next_word"]), next_state
        ).otherwise(acc)

    with_entries = WordLookup(by_first_word).attach(
        posts.withColumn("_words", split_into_words("text")), col("_words"), "_entries"
    )
    initial_state = build_state(lit(0), lit(0).cast("long"), lit(0.0))
    result = aggregate(
        array_compact(transform("_entries", find_longest_match)),
        initial_state,
        accumulate_hit,
    )
    return with_entries.select(
        *posts.columns, inline(array(coalesce(result, initial_state)))
    ).drop("next_word")
