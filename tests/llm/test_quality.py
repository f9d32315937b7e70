import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    table,
    with_conflicting_columns,
)
from touchline.llm.network import fit_temperature, fit_network
from touchline.llm.quality import drop_low_quality, train_quality_model
from touchline.llm.word_vectors import (
    DIMENSIONS,
    context_sums,
    index_vector_positions,
    word_buckets,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_context_vectors_sum_adjacent_words_across_documents(spark):
    texts = [prose(seed, 30) for seed in range(20)] + EDGE_CASE_TEXTS
    positions = index_vector_positions(seed=0)
    sums = context_sums(table(spark, enumerate(texts)).repartition(3), positions)
    expected = np.zeros_like(sums)
    for text in texts:
        buckets = word_buckets((text or "").encode())
        for left, right in zip(buckets, buckets[1:]):
            expected[right, (positions[:, left] - 1) % DIMENSIONS] += [1, -1, 1, -1]
            expected[left, (positions[:, right] + 1) % DIMENSIONS] += [1, -1, 1, -1]
    assert (sums == expected).all()


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    probabilities = fit_network(inputs[:2000], labels[:2000]).probability(inputs[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.97


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_drops_low_quality_documents_and_handles_edge_case_rows(spark):
    texts = {n: (junk if n % 5 == 0 else prose)(n, 30 + n % 200) for n in range(600)}
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, texts[1]),
        (1, texts[1]),
        (2000, prose(1, 50_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*texts.items(), *edge_cases]), "label", "inputs", "quality"
    )
    labels = [(n, int(n % 5 != 0)) for n in range(300)]
    labels += [(None, 0), (1, 1), (2, 0), (400, None), (401, 7), (9999, 0)]
    model = train_quality_model(
        docs_df, table(spark, labels, LABEL_SCHEMA), max_examples=250
    )

    scores = dict(docs_df.select("text", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    ids = [row.doc_id for row in filtered_df.collect()]
    assert set(ids) & set(texts) == {n for n in texts if n % 5}
    assert ids.count(1) == 2 and {None, 2000} <= set(ids)


def test_score_is_constant_when_a_class_is_missing(spark):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    for train_df, labels, expected in [
        (docs_df.limit(0), [], 0.5),
        (docs_df, [(1, 1), (2, 1)], 0.75),
    ]:
        model = train_quality_model(train_df, table(spark, labels, LABEL_SCHEMA))
        scores = [row[0] for row in docs_df.select(model.score()).collect()]
        assert scores == pytest.approx([expected, expected])
