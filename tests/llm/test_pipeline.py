from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    junk,
    needs_tokenizers,
    prose,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

pytestmark = needs_tokenizers

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, chaining stages through Parquet."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: (junk if n % 5 == 0 else prose)(n, 40 + n % 150) for n in range(400)}
    # The password is a dummy test value.
    texts |= {
        401: texts[1],
        402: texts[1],
        403: f"{prose(403, 150)} password=madeup123 end",
    }
    sources = {n: "small" if n % 8 == 3 else "hot" for n in texts}
    rows = [(n, text, "en", sources[n], len(text)) for n, text in texts.items()]
    rows += [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1000)
    ]
    rows += [rows[2], (None, prose(500, 90), None, None, None)]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "secrets", "epoch", "score", "copy"
    )
    docs_df.write.parquet(f"{data_dir}/input")
    labels_df = table(spark, [(n, int(n % 5 != 0)) for n in range(400)], LABEL_SCHEMA)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")

    results = {"input": docs_df.collect()}
    previous = "input"
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, spark.read.parquet(f"{data_dir}/{previous}"), str(data_dir)
        )
        assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
        assert name not in ("secret_scan", "source_mixing") or not uses_python_udf(
            result_df
        )
        result_df.write.parquet(f"{data_dir}/{name}")
        results[name], previous = (
            spark.read.parquet(f"{data_dir}/{name}").collect(),
            name,
        )
    return results


def ids(rows: list) -> Counter:
    return Counter(
        row.doc_id for row in rows if row.doc_id is None or row.doc_id < 1000
    )


def test_quality_classifier_drops_only_low_quality_documents(stages):
    assert set(ids(stages["input"]) - ids(stages["quality_classifier"])) == set(
        range(0, 400, 5)
    )


def test_deduplication_keeps_one_document_per_group(stages):
    dropped_ids = ids(stages["quality_classifier"]) - ids(stages["simhash_near_dedup"])
    assert dropped_ids == {2: 1, 401: 1, 402: 1}


def test_secret_scan_masks_only_the_secret(stages):
    before = Counter(stages["simhash_near_dedup"])
    after = Counter(stages["secret_scan"])
    (old,), (new,) = before - after, after - before
    assert new.text == old.text.replace(
        "madeup123", "[REDACTED]"
    ) and new.n_chars == len(new.text)


def test_mixing_upsamples_small_source_and_downsamples_large_source(stages):
    before, after = (
        Counter(r.source for r in stages[s]) for s in ("secret_scan", "source_mixing")
    )
    assert after["small"] > before["small"] and after["hot"] < before["hot"]
    assert set(stages["source_mixing"]) <= set(stages["secret_scan"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
