"""Jobs that report by country."""

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import sql_parts as sql
from postlytics.jobs.inputs import read_clean, read_countries, read_flat, read_scored
from postlytics.operators import countries, country_flows, reliability
from postlytics.operators.cleaning import DEFAULT_RULES, SpamRules
from postlytics.operators.sentiment import location_sentiment


def country_sentiment(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean sentiment per country, rolled up from posts via author and location ratings, sorted by name."""
    return countries.country_sentiment_of_posts(
        read_scored(spark, data_dir, rules), read_countries(spark, data_dir)
    )


COUNTRY_SENTIMENT_SQL = (
    f"WITH {sql.RATINGS}, {sql.COUNTRY_ROLL_UP} SELECT * FROM country_sentiment"
)


def country_sentiment_full_names(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Compute country sentiment with multi-word name matching, so "South X" is not counted as "X"."""
    locations = location_sentiment(read_scored(spark, data_dir, rules))
    return countries.country_sentiment(
        locations, read_countries(spark, data_dir), match="suffix"
    )


_FULL_NAME = f"""(
    SELECT arg_max(country, length(country)) FROM countries
    WHERE ends_with(' ' || {sql.normalize_location("location")}, ' ' || country) AND len(string_split(country, ' ')) <= 5)"""

COUNTRY_SENTIMENT_FULL_NAMES_SQL = f"""
WITH {sql.RATINGS}, {sql.COUNTRIES}
SELECT name AS location, avg(rating) AS sentiment
FROM (SELECT rating, {_FULL_NAME} AS name FROM locations) WHERE name IS NOT NULL GROUP BY name
"""


def match_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text location with its post count and whether it matches a listed country."""
    return countries.match_countries(
        read_flat(spark, data_dir), read_countries(spark, data_dir)
    )


MATCH_COUNTRIES_SQL = f"""
WITH {sql.FLAT}, {sql.COUNTRIES}
SELECT location, last_token, last_token IN (FROM countries) AS is_country, n_posts
FROM (
    SELECT location, {sql.last_location_token("location")} AS last_token, count(*) AS n_posts
    FROM flat WHERE location IS NOT NULL GROUP BY location)
"""


def infer_town_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country of town-only locations, which the country reports otherwise exclude."""
    return countries.infer_town_countries(
        read_flat(spark, data_dir), read_countries(spark, data_dir)
    )


INFER_TOWN_COUNTRIES_SQL = f"""
WITH {sql.FLAT}, {sql.COUNTRIES},
places AS (
    SELECT location, {_FULL_NAME} AS country, {sql.normalize_location("string_split(location, ',')[1]")} AS town, n_posts
    FROM (SELECT location, count(*) AS n_posts FROM flat GROUP BY location) WHERE town <> ''),
votes AS (
    SELECT town, country, count(DISTINCT screen_name) AS n_authors FROM flat JOIN places USING (location)
    WHERE country IS NOT NULL AND screen_name IS NOT NULL AND contains(location, ',') GROUP BY ALL),
towns AS (SELECT *, n_authors / sum(n_authors) OVER (PARTITION BY town) AS agreement FROM votes)
SELECT location, towns.country, n_posts, n_authors, agreement
FROM places JOIN towns USING (town) WHERE places.country IS NULL AND agreement >= 0.8
"""


def top_hashtags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per country."""
    return countries.top_hashtags_by_country(
        read_clean(spark, data_dir), read_countries(spark, data_dir)
    )


TOP_HASHTAGS_BY_COUNTRY_SQL = f"""
WITH {sql.CLEAN}, {sql.TAG_USES}, {sql.COUNTRIES}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, ht)::INTEGER AS rank,
       ht, count(*) AS countht
FROM tag_uses JOIN countries ON country = {sql.last_location_token("location")} GROUP BY country, ht QUALIFY rank <= 10
"""


def sentiment_by_country_and_day(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Build the dashboard cube of post counts, author counts and sentiment by country and day, with all subtotals."""
    return countries.sentiment_by_country_and_day(
        read_scored(spark, data_dir, rules), read_countries(spark, data_dir)
    )


SENTIMENT_BY_COUNTRY_AND_DAY_SQL = f"""
WITH {sql.SCORED}, {sql.COUNTRIES}
SELECT ['country_day', 'country', 'day', 'total'][grouping(country, day) + 1] AS level, country, day,
       count(*) AS n_posts, count(DISTINCT screen_name) AS n_authors, {sql.POOLED_MEAN_RATING} AS rating
FROM (SELECT *, created::DATE AS day FROM scored) LEFT JOIN countries ON country = {sql.last_location_token("location")}
GROUP BY CUBE (country, day) HAVING n_posts > 0
"""


def country_retweet_flows(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate clean retweets and sentiment by the original author's country at retweet time and the retweeter's."""
    scored_posts = read_scored(spark, data_dir, rules)
    posts = read_flat(spark, data_dir)
    return country_flows.country_retweet_flows(
        scored_posts, posts, read_countries(spark, data_dir)
    )


COUNTRY_RETWEET_FLOWS_SQL = f"""
WITH {sql.SCORED}, {sql.COUNTRIES},
seen AS (
    SELECT screen_name AS writer, created AS seen_at, min(country) AS from_country
    FROM flat JOIN countries ON country = {sql.last_location_token("location")} WHERE created IS NOT NULL GROUP BY ALL),
retweets AS (
    FROM scored LEFT JOIN countries ON country = {sql.last_location_token("location")}
    WHERE created IS NOT NULL AND retweeted_screen_name IS NOT NULL)
SELECT from_country, country AS to_country, count(*) AS n_retweets, count(DISTINCT screen_name) AS n_retweeters,
       {sql.POOLED_MEAN_RATING} AS rating
FROM retweets ASOF LEFT JOIN seen ON retweeted_screen_name = writer AND created >= seen_at GROUP BY ALL
"""


def country_score_reliability(
    spark: SparkSession, data_dir: str, rules: SpamRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate error bars for the country sentiment chart with a leave-one-author-out jackknife."""
    return reliability.country_sentiment_jackknife(
        read_scored(spark, data_dir, rules), read_countries(spark, data_dir)
    )


COUNTRY_SCORE_RELIABILITY_SQL = f"""
WITH {sql.RATINGS}, {sql.COUNTRY_ROLL_UP},
rated AS (
    SELECT country, location, screen_name, rating
    FROM clean JOIN authors USING (screen_name) JOIN countries ON country = {sql.last_location_token("location")}
    WHERE rating IS NOT NULL),
members AS (SELECT DISTINCT country, screen_name AS left_out FROM rated),
remaining AS (
    SELECT country, left_out, location, avg(rating) FILTER (screen_name <> left_out) AS rating
    FROM members JOIN rated USING (country) GROUP BY ALL),
estimates AS (SELECT country, left_out, avg(rating) AS estimate FROM remaining GROUP BY ALL)
SELECT country, count(*) AS n_authors, sentiment, sqrt(var_pop(estimate) * (count(*) - 1)) AS std_error,
       min(estimate) AS lowest, max(estimate) AS highest
FROM estimates JOIN country_sentiment ON location = country GROUP BY country, sentiment
"""
