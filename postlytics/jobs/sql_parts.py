"""SQL expressions and CTEs shared by the jobs' DuckDB queries."""


def split_into_words(text: str) -> str:
    """Return SQL that tokenizes text into lowercase alphanumeric words."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN]+')"


def normalize_location(text: str) -> str:
    """Return SQL that trims whitespace and converts the text to uppercase."""
    return rf"upper(regexp_replace({text}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'))"


def last_location_token(location: str) -> str:
    """Return SQL that extracts and normalizes the last space-delimited token of a location."""
    return normalize_location(f"string_split({location}, ' ')[-1]")


def polarity_label(rating: str) -> str:
    """Return SQL that maps a rating's sign to a polarity label, or to ``unscored`` if the rating is null."""
    return (
        f"coalesce(['negative', 'neutral', 'positive'][sign({rating}) + 2], 'unscored')"
    )


def json_value_at(path: str, sql_type: str) -> str:
    """Return SQL that extracts the integer or boolean at a JSON path in ``doc``, or null on a type mismatch."""
    json_types = "'BOOLEAN'" if sql_type == "BOOLEAN" else "'BIGINT', 'UBIGINT'"
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


def _json_list_at(path: str, field: str) -> str:
    items = f"list_transform(json_extract(doc, '$.{path}[*]'), lambda item: item ->> '$.{field}')"
    return f"CASE WHEN json_type(doc, '$.{path}') = 'ARRAY' THEN {items} END"


def _parse_created_at(created_at: str) -> str:
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    timestamp = f"try_strptime(substr({created_at}, 5), '%b %d %H:%M:%S %z %Y')"
    return f"CASE WHEN regexp_full_match({created_at}, '{pattern}') THEN make_timestamp(epoch_us({timestamp})) END"


STORED_POSTS = f"""
    SELECT id, created_at, {_parse_created_at("created_at")} AS created, source, favorited, retweet_count, text,
           "user".screen_name, "user".name, "user".friends_count, "user".followers_count, "user".statuses_count,
           "user".verified, "user".location,
           retweeted_status IS NOT NULL AS is_retweet,
           retweeted_status.text AS retweeted_text,
           retweeted_status."user".screen_name AS retweeted_screen_name,
           list_transform(entities.urls, lambda item: item.expanded_url) AS urls,
           list_transform(entities.user_mentions, lambda item: item.screen_name) AS mentions,
           list_transform(entities.hashtags, lambda item: item.text) AS tags
    FROM posts"""

DOCS = """docs AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN try_cast(line AS JSON) END AS doc,
           regexp_full_match(line, '[ \\t-\\r]*') AS is_blank
    FROM feed_lines)"""

FEED_POSTS = f"""{DOCS},
feed_posts AS (
    SELECT line_id, received_at, is_blank, doc,
           {json_value_at("id", "BIGINT")} AS id,
           doc ->> '$.created_at' AS created_at,
           {_parse_created_at("(doc ->> '$.created_at')")} AS created,
           doc ->> '$.source' AS source,
           {json_value_at("favorited", "BOOLEAN")} AS favorited,
           {json_value_at("retweet_count", "INTEGER")} AS retweet_count,
           doc ->> '$.text' AS text,
           doc ->> '$.user.screen_name' AS screen_name,
           doc ->> '$.user.name' AS name,
           {json_value_at("user.friends_count", "INTEGER")} AS friends_count,
           {json_value_at("user.followers_count", "INTEGER")} AS followers_count,
           {json_value_at("user.statuses_count", "INTEGER")} AS statuses_count,
           {json_value_at("user.verified", "BOOLEAN")} AS verified,
           doc ->> '$.user.location' AS location,
           doc ->> '$.retweeted_status.text' AS retweeted_text,
           doc ->> '$.retweeted_status.user.screen_name' AS retweeted_screen_name,
           {_json_list_at("entities.urls", "expanded_url")} AS urls,
           {_json_list_at("entities.user_mentions", "screen_name")} AS mentions,
           {_json_list_at("entities.hashtags", "text")} AS tags
    FROM docs)"""

FLAT = f"flat AS ({STORED_POSTS})"
FLAT_WITH_FEED = (
    f"{FEED_POSTS}, flat AS ({STORED_POSTS} UNION ALL BY NAME SELECT * FROM feed_posts)"
)

IS_NOT_SPAM = """(
    statuses_count > 50 AND friends_count / nullif(followers_count, 0) > 0.01
    AND length(text) > 10 AND coalesce(len(tags), 0) < 10)"""
IS_CLEAN = f"({IS_NOT_SPAM} AND regexp_matches(text, '[a-zA-Z0-9]') AND regexp_matches(location, '[a-zA-Z0-9]'))"

CLEAN_FROM_FLAT = f"clean AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM flat WHERE {IS_CLEAN})"
CLEAN = f"{FLAT}, {CLEAN_FROM_FLAT}"

TOKENS = "tokens AS (SELECT row_no, id, screen_name, unnest(string_split(lower(text), ' ')) AS word FROM clean)"

SCORED = f"""{CLEAN}, {TOKENS},
scored AS (
    SELECT clean.*, n_matches, total_rating
    FROM clean JOIN (
        SELECT row_no, count(rating) AS n_matches, sum(rating) AS total_rating
        FROM tokens LEFT JOIN lexicon USING (word) GROUP BY row_no) USING (row_no))"""
POOLED_MEAN_RATING = "sum(total_rating) / nullif(sum(n_matches), 0)"

TAG_USES = "tag_uses AS (SELECT * FROM (SELECT *, unnest(tags) AS ht FROM clean) WHERE ht IS NOT NULL)"

NEXT_LEXICON = """next_lexicon AS (
    SELECT fields[1] AS word,
           CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INTEGER) END AS rating
    FROM (SELECT string_split(line, chr(9)) AS fields FROM lexicon_lines WHERE line <> ''))"""

COUNTRIES = f"countries AS (SELECT DISTINCT {normalize_location('line')} AS country FROM country_lines WHERE country <> '')"

ARCHIVED_LOCATIONS = r"""locations AS (
    SELECT file_name, regexp_extract(line, '(?s)^(.*),', 1) AS location,
           try_cast(string_split(line, ',')[-1] AS DOUBLE) AS rating
    FROM archive_lines WHERE regexp_matches(line, ',(\\N|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$'))"""

CLIENT = """
    CASE WHEN source IS NOT NULL AND strpos(source, '</a>') < strpos(source, '>') + 1 THEN ''
         ELSE source[strpos(source, '>'):strpos(source, '</a>') - 1] END"""


def ratings_ctes(lexicon_table: str) -> str:
    """Build the ``authors`` and ``locations`` rating CTEs from ``clean`` and the given lexicon table."""
    return f"""{TOKENS},
authors AS (SELECT screen_name, avg(rating) AS rating FROM tokens JOIN {lexicon_table} USING (word) GROUP BY screen_name),
locations AS (
    SELECT location, avg(rating) AS rating FROM clean LEFT JOIN authors USING (screen_name) GROUP BY location)"""


RATINGS = f"{CLEAN}, {ratings_ctes('lexicon')}"

RANKINGS = f"""{TAG_USES},
top_hashtags AS (SELECT ht, count(*) AS countht FROM tag_uses GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10),
top_locations AS (SELECT location, count(*) AS cnt FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5),
top_authors AS (
    SELECT screen_name, count(id) AS cnt_id FROM clean
    WHERE screen_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10),
top_clients AS (
    SELECT client AS source, count(*) AS cnt_source FROM (SELECT {CLIENT} AS client FROM clean)
    WHERE client IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3),
most_followed AS (SELECT screen_name, followers_count FROM clean ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10),
most_retweeted AS (
    SELECT retweeted_screen_name AS screen_name, count(*) AS cnt_screen_name FROM clean
    WHERE retweeted_screen_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10),
client_share AS (
    SELECT *, ((2000 * cnt_source) // sum(cnt_source) OVER () + 1) // 2 / 10 AS pct FROM top_clients)"""

POLARITY = """polarity_counts AS (
    SELECT count(*) FILTER (rating > 0) AS positive, count(*) FILTER (rating < 0) AS negative,
           count(*) FILTER (rating = 0) AS neutral
    FROM authors),
polarities AS (
    SELECT unnest(['positive', 'negative', 'neutral']) AS sentiment, unnest([positive, negative, neutral]) AS n
    FROM polarity_counts),
polarity_share AS (SELECT *, ((2000 * n) // nullif(sum(n) OVER (), 0) + 1) // 2 / 10 AS pct FROM polarities)"""

COUNTRY_ROLL_UP = f"""{COUNTRIES},
country_sentiment AS (
    SELECT country AS location, avg(rating) AS sentiment
    FROM locations JOIN countries ON country = {last_location_token("locations.location")} GROUP BY country)"""
