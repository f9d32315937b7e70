import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from touchline.llm.passages import Chunker, Words, remove_repeated_passages

WORDS = st.text("abé", min_size=1, max_size=4)


def digests(words: list[str]) -> set[int]:
    text = Words(" ".join(words).encode())
    return set(text.digests(*Chunker().chunks(text)).tolist())


def count_duplicate_words(
    texts: list[tuple[int, str]], ngram_size: int
) -> dict[int, int]:
    """Count, by brute force, each text's words covered by an n-gram seen in an earlier text."""
    seen, counts = set(), {}
    for doc_id, text in sorted(texts):
        words = text.encode().split()
        ngram_hashes = [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]
        is_duplicate = np.zeros(len(words), bool)
        for i, ngram_hash in enumerate(ngram_hashes):
            is_duplicate[i : i + ngram_size] |= ngram_hash in seen
        counts[doc_id] = is_duplicate.sum()
        seen.update(ngram_hashes)
    return counts


@settings(max_examples=300, deadline=None)
@given(st.lists(WORDS, min_size=50, max_size=50), *[st.lists(WORDS, max_size=30)] * 4)
def test_shared_passage_produces_shared_chunk(
    passage, prefix_a, suffix_a, prefix_b, suffix_b
):
    assert digests(prefix_a + passage + suffix_a) & digests(
        prefix_b + passage + suffix_b
    )


def test_insertion_changes_only_nearby_chunks():
    words = prose(1, 2000).split()
    before = digests(words)
    after = digests([*words[:100], "inserted", *words[100:]])
    assert len(before) > 200 and len(before - after) <= 6


def test_removes_passages_at_exact_boundaries_and_keeps_first_occurrence(spark):
    rows, expected = [], {}
    for case in range(60):
        passage = prose(case, 45 + case % 10)
        for copy_idx in range(3):
            doc_id = 3 * case + copy_idx
            prefix = f"😀 {prose(1000 + doc_id, case + copy_idx)} x{copy_idx} "
            suffix = f" y{copy_idx} {prose(2000 + doc_id, 70)}"
            variant = passage.replace(" ", " \n") if copy_idx == 2 else passage
            rows.append((doc_id, prefix + variant + suffix))
            deduplicated = (
                prefix + suffix,
                45 + case % 10,
                [(len(prefix), len(prefix + variant))],
            )
            expected[doc_id] = (
                deduplicated if copy_idx and case % 10 >= 5 else (rows[-1][1], 0, [])
            )
    result = remove_repeated_passages(table(spark, rows[::-1])).collect()
    assert {row.doc_id: row[1:] for row in result} == expected


def test_adjacent_short_duplicates_are_removed_only_when_sequence_repeats(spark):
    rows, expected = [], {}
    for case in range(0, 200, 5):
        lines = [prose(case + line, 20) for line in range(3)]
        source_texts = [
            f"{prose(1000 + n, 30)} {line} end{n}" for n, line in enumerate(lines, case)
        ]
        rows += enumerate([*source_texts, "\n".join(lines), "\n".join(lines)], case)
        expected[case + 4] = 60
    result_df = remove_repeated_passages(table(spark, rows)).filter("removed_words > 0")
    assert dict(result_df.select("doc_id", "removed_words").collect()) == expected


def test_deduplicates_frequent_and_rare_passages_consistently(spark):
    frequent_passage = prose(1, 60)
    rare_passage = prose(2, 60)
    passages = {doc_id: frequent_passage for doc_id in range(7, 3000)} | {
        3: rare_passage,
        3000: rare_passage,
    }
    rows = [
        (doc_id, f"a{doc_id} {passage} z{doc_id}")
        for doc_id, passage in passages.items()
    ]
    expected = {doc_id: f"a{doc_id}  z{doc_id}" for doc_id in passages}
    expected |= {doc_id: text for doc_id, text in rows if doc_id in (3, 7)}
    result_df = remove_repeated_passages(table(spark, rows[::-1]).repartition(5))
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 80_000)
    passage = prose(2, 60)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (None, long_text),
        (21, f"{passage} {passage}"),
    ]
    duplicates = [(100, long_text), *((doc_id, passage) for doc_id in range(101, 400))]
    docs_df = with_conflicting_columns(
        table(spark, unchanged + duplicates), "start", "excerpts", "removed_words"
    )
    result = remove_repeated_passages(docs_df).select("doc_id", "text").collect()
    expected = unchanged + [(doc_id, "") for doc_id, _ in duplicates]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)
    assert remove_repeated_passages(table(spark, [])).collect() == []
