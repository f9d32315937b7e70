from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from touchline.llm.mixing import mix_sources, source_weights

TOKENS_BY_SOURCE = {"hot": 90_000, "middling": 8_000, "small": 1_500, None: 500}


def collect_source_weights(spark, **constraints) -> list:
    sources_df = table(spark, TOKENS_BY_SOURCE.items(), "source string, tokens long")
    return source_weights(sources_df, **constraints).collect()


def test_exponent_is_tuned_to_target_entropy(spark):
    rows = collect_source_weights(spark, target_entropy=0.7, max_epochs=100)
    weights = np.array([row.weight for row in rows])
    raw_weights = np.array([row.tokens**row.exponent for row in rows])
    assert weights == pytest.approx(raw_weights / raw_weights.sum())
    assert 0.7 <= -(weights * np.log(weights)).sum() / np.log(4) < 0.7 + 1e-6


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_source_weights(spark, target_entropy=1.0, max_epochs=3)
    assert max(row.budget / row.tokens for row in rows) == 3
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(spark, budget=400_000, max_epochs=3)


def test_each_source_fills_token_budget_and_samples_documents_evenly(spark):
    sources = ["hot"] * 1500 + ["middling"] * 200 + ["small"] * 60 + [None] * 40
    rows = [(doc_id, source, 1 + doc_id % 17) for doc_id, source in enumerate(sources)]
    docs_df = table(spark, rows, "doc_id long, source string, size long")
    mixed_df = mix_sources(docs_df, col("size"), block_rows=16)
    assert not uses_python_udf(mixed_df)
    samples = mixed_df.collect()
    by_source = defaultdict(list)
    doc_counts = Counter(row.doc_id for row in samples)
    for row in sorted(samples, key=lambda row: row.progress):
        by_source[row.source].append(row)

    for source, source_rows in by_source.items():
        budget = round(source_rows[0].weight * sum(size for *_, size in rows))
        cumulative_tokens = np.cumsum([0, *(row.n_tokens for row in source_rows)])
        assert budget - 17 < cumulative_tokens[-1] <= budget
        assert [row.progress for row in source_rows] == pytest.approx(
            cumulative_tokens[:-1] / budget
        )
        counts = {
            doc_counts[doc_id] for doc_id, doc_source, _ in rows if doc_source == source
        }
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4

    first_epoch, second_epoch = (
        [r.doc_id for r in by_source["small"] if r.epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert len(by_source["hot"]) < 1500
    remixed_df = mix_sources(docs_df.repartition(5), col("size"), block_rows=16)
    assert Counter(row.doc_id for row in remixed_df.collect()) == doc_counts


def test_edge_case_rows_are_mixed_as_regular_documents(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x y", "a"),
        (4, "word " * 50_000, "b"),
    ]
    docs_df = table(spark, [*rows, rows[0]], "doc_id long, text string, source string")
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df, "block", "Epoch", "draw"), target_entropy=0
    )
    assert Counter(
        mixed_df.select("doc_id", "n_tokens", "epoch", "block").collect()
    ) == {
        (1, 1, 0, "extra"): 2,
        (2, 1, 0, "extra"): 1,
        (None, 2, 0, "extra"): 1,
        (4, 50_000, 0, "extra"): 1,
    }
    assert mix_sources(docs_df.limit(0)).collect() == []
