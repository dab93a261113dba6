import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.jobs import models
from postlytics.jobs import sql_parts as sql
from postlytics.learning import polarity, segments, spam_filter, topics, word_ratings
from postlytics.operators.scoring import score_posts
from tests.builders import make_clean_posts_df, make_flat_posts_df, make_df, post
from tests.comparing import assert_rows, collect_rows, run_sql

LABELLED_POSTS_SQL = """
SELECT id, min(text), polarity, spam, fold FROM posts JOIN post_labels ON post_id = id GROUP BY id, polarity, spam, fold
"""


def fetch_rows(query, data_dir):
    return run_sql(query, data_dir)[1]


def read_metrics(output_dir):
    (line,) = [
        line
        for part in (output_dir / "metrics").glob("*.json")
        for line in part.read_text().splitlines()
    ]
    return json.loads(line)


def test_polarity_model_beats_majority_baseline_on_test_set(
    spark, sample_dir, tmp_path
):
    rows = collect_rows(models.learn_post_polarity(spark, sample_dir, str(tmp_path)))
    ids = fetch_rows(
        "SELECT DISTINCT id FROM posts WHERE id IS NOT NULL AND text IS NOT NULL",
        sample_dir,
    )
    assert sorted(row[:1] for row in rows) == sorted(ids)
    assert all(1 / 3 <= confidence <= 1 for _, _, confidence in rows)

    predictions = {id: label for id, label, _ in rows}
    labelled = fetch_rows(LABELLED_POSTS_SQL, sample_dir)
    labelled = [
        (id, label, fold)
        for id, text, label, _, fold in labelled
        if label and text is not None
    ]
    (majority_label, _), *_ = Counter(
        label for _, label, fold in labelled if fold == "train"
    ).most_common()
    held_out = [(id, label) for id, label, fold in labelled if fold == "test"]
    accuracy = np.mean([predictions[id] == label for id, label in held_out])
    assert accuracy >= np.mean([majority_label == label for _, label in held_out]) + 0.2
    assert read_metrics(tmp_path) == {
        "n_posts": len(held_out),
        "accuracy": pytest.approx(accuracy),
    }


def test_polarity_model_uses_words_seen_only_once(spark, tmp_path):
    posts_df = make_df(
        spark,
        "posts",
        [post(n, text=text) for n, text in enumerate(["rare", "odd", "rare", "odd"])],
    )
    labels_df = make_df(
        spark,
        "post_labels",
        [(0, "positive", None, "train"), (1, "negative", None, "train")],
    )
    lexicon_df = make_df(spark, "lexicon", [])
    polarity.train(posts_df, labels_df, lexicon_df, f"{tmp_path}/model")
    predictions_df = polarity.predict(
        posts_df.filter("id > 1"), lexicon_df, f"{tmp_path}/model"
    )
    assert_rows(
        predictions_df.select("id", "predicted"), [(2, "positive"), (3, "negative")]
    )


def test_spam_filter_meets_auc_threshold_on_test_set(spark, sample_dir, tmp_path):
    rows = collect_rows(models.learn_spam_filter(spark, sample_dir, str(tmp_path)))
    ids = fetch_rows("SELECT DISTINCT id FROM posts WHERE id IS NOT NULL", sample_dir)
    assert sorted(row[:1] for row in rows) == sorted(ids)
    assert all(
        0 <= score <= 1 and is_spam == (score >= 0.5) for _, score, is_spam in rows
    )

    score_by_id = {id: value for id, value, _ in rows}
    held_out = [
        (score_by_id[id], is_spam)
        for id, _, _, is_spam, fold in fetch_rows(LABELLED_POSTS_SQL, sample_dir)
        if fold == "test"
    ]
    spam_scores, ham_scores = (
        np.array([value for value, label in held_out if label is target])
        for target in (True, False)
    )
    auc = np.mean((np.sign(spam_scores[:, None] - ham_scores) + 1) / 2)
    assert auc >= 0.8
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    posts = [
        post(n, text=("fine day", "sour day")[n % 2], statuses=(5, 5000)[n % 2])
        for n in range(40)
    ]
    train_labels = [
        (n, ("positive", "negative")[n % 2], n % 2 == 0, "train") for n in range(10)
    ]
    flipped_test_labels = [
        (n, ("negative", "positive")[n % 2], n % 2 == 1, "test") for n in range(10, 40)
    ]
    posts_df = make_df(spark, "posts", posts)
    lexicon_df = make_df(spark, "lexicon", [])
    features_df = spam_filter.extract_post_features(make_flat_posts_df(spark, posts))

    def train_and_predict(labels, model_dir):
        labels = make_df(spark, "post_labels", labels)
        polarity.train(posts_df, labels, lexicon_df, f"{model_dir}/polarity")
        spam_filter.train(features_df, labels, f"{model_dir}/spam")
        scores_df = spam_filter.predict(features_df, f"{model_dir}/spam")
        return polarity.predict(posts_df, lexicon_df, f"{model_dir}/polarity").join(
            scores_df, "id"
        )

    assert_rows(
        train_and_predict(train_labels + flipped_test_labels, tmp_path / "with"),
        collect_rows(train_and_predict(train_labels, tmp_path / "without")),
    )


def test_spam_filter_scores_null_and_extreme_values(spark, awkward_dir):
    scores = [
        score
        for _, score, _ in collect_rows(models.learn_spam_filter(spark, awkward_dir))
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    "job",
    [
        models.learn_post_polarity,
        models.learn_spam_filter,
        models.learn_word_ratings,
        models.author_segments,
        models.post_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def assert_near_best_ridge_fit(rows, data_dir):
    examples = [
        (set(text.lower().split(" ")) - {""}, word_ratings.TARGETS[label])
        for _, text, label, _, fold in fetch_rows(LABELLED_POSTS_SQL, data_dir)
        if label and fold == "train" and text is not None
    ]
    doc_freqs = Counter(word for words, _ in examples for word in words)
    lexicon_words = {
        word for (word,) in fetch_rows("SELECT word FROM lexicon", data_dir)
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (word, n, word in lexicon_words) for word, n in doc_freqs.items() if n >= 5
    )

    features = np.array(
        [[row[0] in words for row in rows] for words, _ in examples], float
    )
    targets = np.array([target for _, target in examples])
    features, targets = features - features.mean(axis=0), targets - targets.mean()

    def loss(weights):
        return np.sum((features @ weights - targets) ** 2) + 5 * weights @ weights

    optimal_weights = np.linalg.solve(
        features.T @ features + 5 * np.eye(len(rows)), features.T @ targets
    )
    assert loss(np.array([row[3] for row in rows])) <= 1.002 * loss(optimal_weights)


def test_word_ratings_minimise_ridge_loss_and_are_exported(spark, sample_dir, tmp_path):
    rows = collect_rows(models.learn_word_ratings(spark, sample_dir, str(tmp_path)))
    assert_near_best_ridge_fit(rows, sample_dir)
    exported_df = spark.read.csv(
        f"{tmp_path}/word_ratings",
        "word string, weight double",
        "\t",
        escape='"',
        multiLine=True,
    )
    assert_rows(exported_df, [(word, weight) for word, _, _, weight in rows])


def test_word_ratings_handle_vocabulary_too_large_to_broadcast(
    spark, awkward_dir, nothing_is_small
):
    assert_near_best_ridge_fit(
        collect_rows(models.learn_word_ratings(spark, awkward_dir)), awkward_dir
    )


def test_word_weights_are_zero_for_constant_labels(spark):
    posts_df = make_df(spark, "posts", [post(n, text="same words") for n in range(6)])
    labels_df = make_df(
        spark, "post_labels", [(n, "positive", None, "train") for n in range(6)]
    )
    ratings_df = word_ratings.learn_word_ratings(
        posts_df, labels_df, make_df(spark, "lexicon", [("same", None)])
    )
    assert_rows(ratings_df, [("same", 6, True, 0.0), ("words", 6, False, 0.0)])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    authors = fetch_rows(
        f"""WITH {sql.FLAT}
        SELECT screen_name, count(*), greatest(max(followers_count), 0), greatest(max(friends_count), 0),
               greatest(max(statuses_count), 0)
        FROM flat WHERE screen_name IS NOT NULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    rows = sorted(collect_rows(models.author_segments(spark, data_dir)))
    assert [row[:2] for row in rows] == [author[:2] for author in authors]

    segment_ids = np.array([row[2] for row in rows])
    assert set(segment_ids) == set(range(5))
    points = np.log1p([author[1:] for author in authors])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[segment_ids == i].mean(axis=0) for i in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment_ids) >= 0.97
    assert distances[np.arange(len(rows)), segment_ids].sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize(
    "sizes", [[7], [7, 900], [0, 10**9, 10**9 + 1, 10**9 + 2, 10**9 + 3]]
)
def test_up_to_k_distinct_follower_counts_get_separate_segments(spark, sizes):
    posts = [
        post(author=f"{size} {i}", followers=size) for size in sizes for i in range(3)
    ]
    rows = collect_rows(segments.author_segments(make_flat_posts_df(spark, posts)))
    assert len({(name.split()[0], segment) for name, _, segment in rows}) == len(sizes)
    assert len({segment for _, _, segment in rows}) == len(sizes)


def test_topic_model_recovers_synthetic_topics_and_ignores_viral_posts(spark):
    rng = random.Random(5)
    topic_sizes = {
        "goal": 200,
        "rain": 190,
        "food": 180,
        "song": 170,
        "seat": 160,
        "tram": 150,
        "flag": 140,
        "card": 130,
    }
    topic_sentiments = {"goal": ("🎉", 3), "rain": ("💔", -3)}
    noise_words = [f"filler{i}" for i in range(200)]

    def make_text(true_topic):
        topic_words = rng.sample([f"{true_topic}{i}" for i in range(6)], 3)
        return " ".join(
            [
                "RT @fan: the",
                *topic_words,
                *rng.sample(noise_words, 2),
                topic_sentiments.get(true_topic, [""])[0],
                "#Everywhere",
            ]
        )

    texts = [
        make_text(true_topic)
        for true_topic, size in topic_sizes.items()
        for _ in range(size)
    ]
    texts += ["#only #tags https://here.example", *["one much shared joke today"] * 99]
    scored_df = score_posts(
        make_clean_posts_df(spark, [post(text=text) for text in texts]),
        make_df(spark, "lexicon", topic_sentiments.values()),
    )
    *topic_rows, unassigned_row = collect_rows(topics.post_topics(scored_df))

    assert unassigned_row == (None, None, 100, 100 / len(texts), None)
    for (topic, top_words, n_posts, _, rating), (true_topic, size) in zip(
        topic_rows, topic_sizes.items(), strict=True
    ):
        assert top_words.startswith(topic) and set(top_words.split()) == {
            f"{true_topic}{i}" for i in range(6)
        }
        assert (n_posts, rating) == (
            size,
            topic_sentiments.get(true_topic, [None, None])[1],
        )


def test_topics_account_for_every_clean_post(spark, awkward_dir):
    ((n_clean,),) = fetch_rows(
        f"WITH {sql.CLEAN} SELECT count(*) FROM clean", awkward_dir
    )
    assert_rows(
        models.post_topics(spark, awkward_dir).agg(F.sum("n_posts"), F.sum("share")),
        [(n_clean, 1.0)],
    )
