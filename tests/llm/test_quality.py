import random
import re
import string

import numpy as np
import pytest

from dishlane.llm import queries
from dishlane.llm.quality import QualityModel, minimize_non_negative_risk
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, read_table_rows


def generate_quality_text(rng):
    return generate_prose(rng, rng.randint(30, 200))


def generate_spam_text(rng):
    """Generate synthetic spam: keyword stuffing, a table of numbers, or a navigation menu."""
    tokens = words(rng, rng.randint(30, 200))
    return rng.choice(
        [
            " ".join(tokens[:4] * 25),
            " ".join(str(rng.random()) for _ in tokens),
            " » ".join(tokens).title(),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(14)
    trusted = [(n, generate_quality_text(rng)) for n in range(400)]
    web = [
        (n, generate_quality_text(rng) if n % 10 < 7 else generate_spam_text(rng))
        for n in range(1500)
    ]
    return QualityModel.fit(
        make_documents_df(spark, trusted + EDGE_CASE_ROWS),
        make_documents_df(spark, web + EDGE_CASE_ROWS),
        max_examples=1000,
    )


def test_fit_estimates_positive_class_prior(model):
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_max_examples_does_not_limit_unlabelled_documents(spark):
    rng = random.Random(23)
    trusted = make_documents_df(
        spark, [(n, generate_quality_text(rng)) for n in range(100)]
    )
    web = make_documents_df(
        spark,
        [
            (n, generate_quality_text(rng) if n % 10 < 7 else generate_spam_text(rng))
            for n in range(600)
        ],
    )
    capped_model = QualityModel.fit(trusted, web.repartition(3), max_examples=100)
    default_model = QualityModel.fit(trusted, web)
    assert capped_model.prior == pytest.approx(default_model.prior)
    assert capped_model.weights == pytest.approx(default_model.weights, abs=1e-6)


def test_detects_unseen_spam_without_negative_labels(spark, model):
    rng = random.Random(15)
    rows = [(1, generate_quality_text(rng)) for _ in range(100)] + [
        (0, generate_spam_text(rng)) for _ in range(100)
    ]
    scored = model.transform(make_documents_df(spark, rows)).collect()
    assert np.mean([(row.score >= 0.5) == row.doc_id for row in scored]) >= 0.97


def test_text_with_randomized_letters_scores_low(spark, model):
    # These texts are corrupted on purpose for the test.
    rng = random.Random(36)
    rows = [
        (
            n,
            re.sub(
                "[a-z]",
                lambda _: rng.choice(string.ascii_lowercase),
                generate_quality_text(rng),
            ),
        )
        for n in range(100)
    ]
    assert (
        max(
            row.score
            for row in model.transform(make_documents_df(spark, rows)).collect()
        )
        < 0.3
    )


def test_scores_edge_cases_and_long_text_without_truncation(spark, model):
    rng = random.Random(16)
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(rng, 20_000) + " buy 42 »" * 100_000)]
    scores = [
        row.score
        for row in model.transform(
            with_conflicting_columns(make_documents_df(spark, rows), "score")
        ).collect()
    ]
    assert (
        scores[:4] == [0] * 4
        and scores[4] == scores[5]
        and 0 < scores[6] < 1
        and scores[7] < 0.3
    )
    assert model.transform(make_documents_df(spark, [])).collect() == []


def test_score_is_neutral_without_trusted_documents(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    assert_rows(
        QualityModel.fit(make_documents_df(spark, []), docs).transform(docs),
        [(1, "some words", 0.5)],
    )


def test_non_negative_risk_correction_limits_overfitting():
    rng = np.random.default_rng(17)
    trusted = rng.normal(size=(20, 200))
    unlabelled = rng.normal(size=(40, 200))
    weights = minimize_non_negative_risk(trusted, unlabelled, 0.5)
    assert (
        np.logaddexp(0, unlabelled @ weights).mean()
        - 0.5 * np.logaddexp(0, trusted @ weights).mean()
        > -0.3
    )


def test_minimized_risk_is_no_worse_than_grid_search():
    rng = np.random.default_rng(37)
    positives, negatives = (
        np.column_stack([rng.normal(mean, 1, 600), np.ones(600)]) for mean in (1, -1)
    )
    trusted = positives[:300]
    unlabelled = np.vstack([positives[300:], negatives[:200]])

    def compute_risk(weights):
        loss_as_positive, loss_as_negative = (
            np.logaddexp(0, sign * trusted @ weights).mean() for sign in (-1, 1)
        )
        negative_class_risk = (
            np.logaddexp(0, unlabelled @ weights).mean() - 0.6 * loss_as_negative
        )
        return (
            0.6 * loss_as_positive
            + abs(negative_class_risk)
            + 3e-4 * weights @ weights / 2
        )

    grid = np.mgrid[-4:4:0.1, -4:4:0.1].reshape(2, -1).T
    assert compute_risk(minimize_non_negative_risk(trusted, unlabelled, 0.6)) <= min(
        map(compute_risk, grid)
    )


def test_query_has_high_per_class_recall_on_held_out_labels(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_dir, "labels")
    }
    held_out = [
        row
        for row in queries.quality_scores(spark, small_dir).collect()
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )
