"""Tests for the URL filter. All URLs in this file are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import uses_python_udf, table
from touchline.llm.boosting import fit_trees
from touchline.llm.url_filter import classify_urls, lexical_features, train_url_model

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: int, n_pairs: int) -> list[tuple[str, bool]]:
    rng, rows = random.Random(seed), []
    for _ in range(n_pairs):
        domain = "".join(rng.choices("aeinrst", k=rng.randint(5, 14)))
        allowed_url = f"https://{domain}.example/news/{rng.randrange(10**5)}"
        blocked_urls = [
            allowed_url.replace(".example", ".invalid"),
            allowed_url.replace(domain, f"{domain[:4]}{rng.randrange(10**6)}"),
            f"{allowed_url}?a=1&b=2&c=3",
        ]
        rows += [
            (allowed_url + rng.choice(["", "?page=2"]), False),
            (rng.choice(blocked_urls), True),
        ]
    return rows


def test_lexical_features(spark):
    rows = [
        ("ab://a-1.c/x/y?utm_a=1&b#c&d", "a-1.c", "/x/y"),
        ("aabb", "", ""),
        ("", "", ""),
    ]
    urls_df = table(spark, rows, "url string, host string, path string")
    full, plain, empty = urls_df.withColumns(lexical_features()).collect()
    assert (full.host_depth, full.path_depth, full.host_hyphens) == (2, 2, 1)
    assert (full.parameters, full.tracking_parameters, full.host_digit_ratio) == (
        2,
        1,
        0.2,
    )
    assert full.host_entropy == pytest.approx(np.log2(5)) and plain.url_entropy == 1
    assert set(empty[3:]) == {0}


def test_boosting_outperforms_single_tree(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2)).tolist()
    rows = [(x, y, int(x * x + y * y < 0.6)) for x, y in points]
    schema = "x double, y double, label int"
    model = fit_trees(table(spark, rows[:2000], schema), ["x", "y"], trees=8, depth=2)

    def compute_holdout_accuracy() -> float:
        predictions_df = table(spark, rows[2000:], schema).select(
            "label", model.probability()
        )
        return np.mean(
            [label == (prob > 0.5) for label, prob in predictions_df.collect()]
        )

    assert compute_holdout_accuracy() > 0.92
    del model.trees[1:]
    assert compute_holdout_accuracy() < 0.85


def test_classifier_generalizes_to_unseen_urls(spark):
    examples = [
        *make_labelled_urls(1, 600),
        (None, True),
        ("x", None),
        ("", False),
        ("", False),
    ]
    model = train_url_model(
        table(spark, examples, LABELLED_URL_SCHEMA), max_examples=1000, trees=4
    )
    classified_df = classify_urls(
        table(spark, make_labelled_urls(2, 300), LABELLED_URL_SCHEMA), {}, model
    )
    assert not uses_python_udf(classified_df)
    assert (
        np.mean(
            [row.blocked == (row.verdict == "block") for row in classified_df.collect()]
        )
        > 0.97
    )
