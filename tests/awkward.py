"""A small edge-case dataset with many nulls, ties, duplicates and malformed values.

All data is synthetic, and the malformed lines are intentional.
"""

import json
import random

from tests.builders import delete_notice, make_feed_rows, post

AUTHORS = ["ticker"] * 8 + [
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "zoë",
    "😀",
    "￮",
    "",
    " ",
    "\\N",
    "a,b",
    None,
]
LOCATIONS = [
    *(
        "Northport, Aland",
        "aland",
        "Aland ",
        "Aland.",
        "Aland\t",
        "Town,Aland",
        "South Aland",
        " far south aland ",
    ),
    *(
        "Bridge, Bérvia",
        "Free Ports of the Coast",
        "Old Free Ports of the Coast",
        "South  Aland",
        "Coast",
    ),
    *(
        '"quoted" Aland',
        'a""b',
        "back\\slash\\",
        '\\"',
        "\\N",
        "two\nlines Aland",
        "two\r\nlines",
        "cr\ralone",
    ),
    *("#1 fan", "\ufeffmarked", "null", "0", "", " ", "東京", None),
]
WORDS = [
    *(
        "good",
        "GOOD",
        "good!",
        "bad",
        "not",
        "not",
        "very",
        "great",
        "meh",
        "twice",
        "unrated",
        "Capital",
        "café",
    ),
    *(
        "cup",
        "Final",
        "#Striker",
        "striker's",
        "strikers",
        "🎉",
        "",
        "a\tb",
        "x\u00a0y",
        "new\nline",
        "2025",
        "ставка",
    ),
]
TAGS = ["Cup"] * 4 + [
    "cup",
    "Final",
    "Goal",
    "",
    "é",
    "😀",
    "￮",
    "a",
    "b",
    "c",
    "d",
    "e",
    "f,g",
    None,
]
SOURCES = [
    *['<a href="x">App</a>'] * 3,
    *(
        '<a href="x">The "Web", too </a>',
        "<a>a > b</a></a>",
        "<a></a>",
        "<a>open",
        "</a>",
        "x</a>y>",
        "web",
        "",
        None,
    ),
]
URLS = [
    *(
        "https://news.example/a",
        "HTTP://WWW.News.Example:80/a",
        "http://www.www.x.example?q",
        "https://#top",
    ),
    *(
        "ftp://files.example",
        "news.example/a",
        "https://www.",
        " https://late.example",
        None,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "Mon Jun 24 02:10:00 +0200 2025",
        "Tue Jun 23 19:00:30 -0530 2025",
        "Tue Jun 31 00:00:00 +0000 2025",
    ),
    *(
        "Tue Jun 24 25:00:00 +0000 2025",
        "Tue Jun 4 10:00:00 +0000 2025",
        "2025-06-24T00:00:00Z",
        "",
        None,
    ),
]
EDGE_CASE_LINES = [
    *(
        "",
        " \t",
        "null",
        "42",
        "[]",
        '"text"',
        "{}",
        "Connection lost",
        '{"id":1,"text":"striker',
        "{'id':1}",
    ),
    *(
        '{"id":1,"text":"striker"} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '[{"id":1,"text":"striker"}]',
    ),
    *(
        '{"id":1}]',
        '{"id":1,"user":{"verified":tru},"text":"striker"}',
        '{"ID":5,"Text":"striker"}',
    ),
    *(
        '{"id":"7"}',
        '{"id":7.0}',
        '{"id":9223372036854775808}',
        '{"id":9223372036854775807}',
        '{"id":-3}',
    ),
    *(
        '{"id":8,"text":["striker"]}',
        ' {"id":9,"text":"\\u0053triker caf\\u00e9"} ',
        '{"id":10,"user":"nobody"}',
    ),
    *(
        '{"id":11,"retweet_count":2147483648}',
        '{"id":12,"favorited":1}',
        '{"id":13,"entities":{"hashtags":7}}',
    ),
    *(
        '{"id":14,"user":{"friends_count":{"n":1},"screen_name":"ann"}}',
        '{"id":15,"retweet_count":""}',
    ),
    *(
        '{"limit":{"track":5}}',
        '{"limit":null}',
        '{"id":16,"limit":1}',
        '{"delete":null}',
        '{"user":{"limit":1}}',
    ),
    *(
        '{"delete":{"status":{"id":"20"}}}',
        '{"delete":{"status":{"id":21.0}}}',
        '{"Delete":{"status":{"id":22}}}',
    ),
    *(
        '{"d\\u0065lete":{"status":{"id":23}}}',
        '{"delete":{"status":{"id":24}}',
        '{"delete":{"status":{"id":-5}}}',
    ),
]
PHRASES = [
    " Cup Final",
    "final-cup",
    "striker",
    "striker",
    "STRIKER ",
    "café",
    "cafe",
    "",
    "!!",
    "2025",
]
MESSAGES = [
    "Win a FREE cup, not good enough?",
    "win a free  cup,\tnot good enough? ",
    "the ticker says good good goal",
]


def _random_post(rng: random.Random) -> dict:
    def maybe_edge_case(default, *edge_cases):
        return default if rng.random() < 0.9 else rng.choice(edge_cases)

    def sample_list(values, usual_max):
        return maybe_edge_case(
            rng.choices(values, k=rng.randint(0, usual_max)),
            None,
            rng.choices(values, k=rng.choice((9, 10))),
        )

    offset_seconds = rng.choice((0, 3600, 86400, 2 * 86400, 8 * 86400)) + rng.choice(
        (
            rng.randrange(-20, 200),
            rng.randrange(-8, 9) * 900 + rng.randrange(-1, 2),
            rng.randrange(7200),
        )
    )
    text = (
        " ".join(rng.choices(WORDS, k=rng.randint(2, 9)))
        if rng.random() < 0.7
        else rng.choice(MESSAGES)
    )
    record = post(
        id=maybe_edge_case(
            rng.randrange(600) + rng.choice((0, 0, 1 << 53, (1 << 60) + (1 << 51))),
            None,
            23,
            -5,
        ),
        author=rng.choice(AUTHORS),
        text=maybe_edge_case(
            text, None, "", "0123456789", "0123456789😀", "!!! ??? ... !!!"
        ),
        at=maybe_edge_case(offset_seconds, *EDGE_CASE_TIMESTAMPS),
        location=rng.choice(LOCATIONS),
        tags=sample_list(TAGS, 4),
        mentions=sample_list(AUTHORS, 2),
        urls=sample_list(URLS, 2),
        retweet_of=rng.choice(AUTHORS) if rng.random() < 0.4 else None,
        original_text=maybe_edge_case(rng.choice(MESSAGES), None, ""),
        source=rng.choice(SOURCES),
        statuses=maybe_edge_case(rng.randrange(51, 300), 50, 10, None),
        friends=maybe_edge_case(rng.randrange(2, 60), 1, 0, None, 2**31 - 1),
        followers=maybe_edge_case(
            rng.choice((99, 100, 101)), 0, -1, None, 2**31 - 1, -(2**31)
        ),
        retweet_count=rng.choice((0, 1, None)),
    )
    if record["entities"]["hashtags"] and rng.random() < 0.1:
        record["entities"]["hashtags"][0] = None
    return record | maybe_edge_case(
        {},
        {"user": None},
        {"entities": None},
        {"retweeted_status": {}},
        dict.fromkeys(record),
        {},
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for all input tables."""
    rng = random.Random(seed)
    posts = [_random_post(rng) for _ in range(1200)]
    posts += rng.choices(posts, k=100)
    notices = [delete_notice(record["id"]) for record in rng.choices(posts, k=40)]
    feed_records = (
        [_random_post(rng) for _ in range(400)] + rng.choices(posts, k=50) + notices
    )
    lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in feed_records
    ] + EDGE_CASE_LINES * 2
    rng.shuffle(lines)
    ids = sorted({record["id"] for record in posts} - {None})
    ratings = [
        "1.5",
        "-2",
        "+.5",
        "3.",
        "5.0E-4",
        "\\N",
        "",
        "n/a",
        "NaN",
        "1d",
        " 1",
        "1 ",
    ]
    single_line_locations = [
        loc for loc in LOCATIONS if loc is not None and not set(loc) & set("\r\n\ufeff")
    ]
    return {
        "posts": posts,
        "feed_lines": make_feed_rows(lines, spacing=333.7),
        "post_labels": [
            (
                id,
                rng.choice(("positive", "negative", "neutral", None)),
                rng.choice((True, False, None)),
                fold,
            )
            for id in [*rng.sample(ids, 300), 999_999]
            for fold in [rng.choice(("train", "train", "test"))]
        ],
        "archive_lines": [
            (rng.choice(("a.csv", 'b,"c".csv', "")), line)
            for line in [
                "",
                " ",
                "1.5",
                "no comma",
                *(f"{loc},{r}" for loc in single_line_locations for r in ratings),
            ]
            * 2
        ],
        "lexicon": [
            *(
                ("good", 2),
                ("bad", -2),
                ("great", 3),
                ("meh", 0),
                ("twice", 1),
                ("twice", -4),
                ("café", 1),
                ("🎉", 3),
            ),
            *(
                ("not good", -2),
                ("Not  good!", -3),
                ("not very good", -1),
                ("good good", 5),
                ("very bad", None),
            ),
            *(
                ("Capital", 4),
                ("unrated", None),
                ("unused", 5),
                ("", 1),
                (None, 2),
                (" bad", -5),
                ("bad", -2),
            ),
        ],
        "lexicon_lines": [
            *(
                "good\t-1",
                "good\t-1",
                "bad\t+3\textra",
                '"great\t3',
                "#cup\t1",
                " meh\t2",
                "twice\t007",
                "cup\t1.0",
            ),
            *(
                "very\t2147483648",
                "not\t-2147483648",
                "final\t 1",
                "café\t",
                "no tab",
                "\t2",
                "\t",
                " ",
                "",
                "é\t٣",
            ),
        ],
        "country_lines": [
            *(
                "Aland",
                "ALAND",
                " South Aland\t",
                "Far South Aland",
                "Bérvia ",
                "Free Ports of the Coast",
                "",
                " ",
            ),
            "Old Free Ports of the Coast",
        ],
        "tracked_phrases": PHRASES,
    }
