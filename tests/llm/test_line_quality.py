from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from postlytics.llm.chain_crf import ChainCrf
from postlytics.llm.jobs import line_quality_scores, read_corpus_table
from postlytics.llm.line_quality import fit_line_model, score_documents
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(text):
    """Create synthetic low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


def test_marginals_loss_and_gradient_match_enumeration():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    lengths = np.array([5, 1, 3])
    parameters = rng.normal(size=7)
    labels = rng.integers(0, 2, 9)

    def build_crf(parameters):
        return ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))

    crf = build_crf(parameters)
    expected_marginals = []
    expected_loss = 0.0
    for doc_features, doc_labels in zip(
        np.split(features, [5, 6]), np.split(labels, [5, 6])
    ):
        paths = np.array(list(product((0, 1), repeat=len(doc_features))))
        potentials = np.exp(
            paths @ (doc_features @ crf.weights)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(potentials @ paths / potentials.sum())
        expected_loss -= np.log(
            potentials[(paths == doc_labels).all(axis=1)][0] / potentials.sum()
        )
    assert crf.marginals(features, lengths) == pytest.approx(expected_marginals)
    loss, gradient = crf.loss_and_gradient(features, lengths, labels)
    perturbed_losses = [
        build_crf(parameters + step).loss_and_gradient(features, lengths, labels)[0]
        for step in np.eye(7) * 1e-6
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_held_out_accuracy_exceeds_thresholds(spark, sample_dir):
    scored = line_quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy = dict(
        scored.filter("held_out").groupBy("quality").agg(avg(is_correct)).collect()
    )
    assert accuracy[0] > 0.9 and accuracy[1] > 0.97


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    rows = [
        (i, generate_text(i, 90) if i % 3 else corrupt_text(generate_text(i, 90)))
        for i in range(150)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_line_model(
        make_documents_df(spark, rows, clashing="quality features"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    lines = [
        *generate_text(500, 135).split("\n"),
        *corrupt_text(generate_text(501, 81)).split("\n"),
    ]
    scored = score_documents(
        make_documents_df(
            spark, [(-1, "\n".join(lines)), *make_edge_case_rows()], clashing="score"
        ),
        model,
    ).collect()
    mixed_doc = scored[0]
    assert [round(score) for score in mixed_doc.line_scores] == [1] * 5 + [0] * 3
    assert mixed_doc.score == pytest.approx(
        np.average(
            mixed_doc.line_scores, weights=[len(line.encode()) for line in lines]
        )
    )
    assert len(scored) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, make_edge_case_rows(100))
    model = fit_line_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert {
        (row.score, row.predicted) for row in score_documents(docs, model).collect()
    } == {(0.5, 1)}
    assert score_documents(make_documents_df(spark, []), model).count() == 0
