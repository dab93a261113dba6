"""Column expressions for a post's text, location, client and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    greatest,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    substr,
    substring_index,
    trim,
    upper,
)

WHITE_SPACE = " \t\n\x0b\f\r"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace; ``trim`` alone would leave tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return regexp_like(text, lit(r"\A\s*+\z"))


def has_ascii_letter_or_digit(text: Column | str) -> Column:
    """Check for an ASCII letter or digit, which is required to match the lexicon or the country list."""
    # Fast path: a byte search for two common letters matches most texts and avoids decoding them for the regex.
    return (
        contains(text, lit("a"))
        | contains(text, lit("e"))
        | regexp_like(text, lit("[a-zA-Z0-9]"))
    )


def is_longer_than(text: Column | str, code_points: int) -> Column:
    """Check whether the text has more than ``code_points`` code points.

    A code point takes at most four bytes, so checking the byte length first avoids counting for long texts.
    """
    return (octet_length(text) > 4 * code_points) | (length(text) > code_points)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on single spaces, preserving punctuation and empty tokens."""
    return split(lower(text), " ")


def split_into_words(text: Column | str) -> Column:
    """Extract lowercased runs of Unicode letters and numbers, so punctuation does not prevent word matches."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def normalize_message(text: Column | str) -> Column:
    """Lowercase the text and normalize its whitespace, so near-duplicates compare equal."""
    return trim(regexp_replace(lower(text), r"\s{2,}|[\t-\r]", " "))


def place_name(text: Column | str) -> Column:
    """Normalize a place name for comparison by stripping and uppercasing it."""
    return upper(strip(text))


def last_location_token(location: Column | str) -> Column:
    """Return the normalized token after a location's last space; empty if the location ends with a space."""
    return place_name(substring_index(location, " ", -1))


def extract_client_name(source: Column | str, keep_marker: bool = True) -> Column:
    """Extract the text of an HTML anchor, or an empty string if ``source`` is not a closed anchor.

    Published reports include the ``>`` that precedes the client name, so it is kept by default.
    """
    start = instr(source, ">") + (0 if keep_marker else 1)
    return substr(source, start, greatest(instr(source, "</a>") - start, lit(0)))


def extract_url_host(url: Column | str) -> Column:
    """Extract a URL's lowercased host without ``www.``; empty unless the scheme is HTTP or HTTPS."""
    return lower(regexp_extract(url, r"(?i)\Ahttps?://(?:www\.)?([^/?#:]*)", 1))
