import re

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from touchline.llm.gray_index import BlockIndex, candidate_block_pairs, hamming_links
from touchline.llm.groups import assign_component_ids
from touchline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(codes: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    values = np.array([code % 2**64 for code in codes.values()], np.uint64)
    return brute_force_components(
        list(codes), np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def make_code_chains(count: int) -> np.ndarray:
    """Generate chains in which consecutive codes have a Hamming distance of one to six."""
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, count, np.uint64)
    for i in range(count):
        if i % 12:
            flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
            codes[i] = codes[i - 1] ^ np.uint64(sum(1 << bit for bit in flipped_bits))
    return codes


def test_fingerprint_matches_reference():
    for text in [*EDGE_CASE_TEXTS, "a b c", "a b c d", "same " * 9, prose(1, 70_000)]:
        assert fingerprint((text or "").encode()) % 2**64 == reference_fingerprint(text)


def test_block_index_matches_brute_force_hamming_search():
    codes = np.sort(make_code_chains(1001))
    batches = BlockIndex(codes).matches(codes, 3)
    diff_bits = codes[:, None] ^ codes
    is_match = (np.bitwise_count(diff_bits) <= 3) & (
        np.bitwise_count(diff_bits >> 32) <= 1
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_match))
    )


def test_internal_nodes_prune_most_block_pairs(spark):
    patterns = ((node ^ node >> 1) << 54 for node in range(512))
    rows = [(0, node, bits, bits + 2**54 - 1) for node, bits in enumerate(patterns)]
    blocks_df = table(
        spark, rows, "view int, node long, set_in_all long, set_in_any long"
    )
    assert candidate_block_pairs(blocks_df, 512, 3).count() == 512 + 512 * 9 // 2


@pytest.mark.parametrize(("distance", "block_codes"), [(3, 9), (4, 400)])
def test_connected_components_match_brute_force(spark, distance, block_codes):
    codes = dict(enumerate(make_code_chains(1200).view(np.int64).tolist()))
    members_df = table(spark, codes.items(), "id long, node long")
    edges_df = hamming_links(members_df.toDF("id", "code"), distance, block_codes)
    components_df = assign_component_ids(members_df, "id", edges_df).select(
        "id", "component_id"
    )
    assert dict(components_df.collect()) == brute_force_groups(codes, distance)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 20_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                *["a crowd of copies"] * 300,
            ]
        )
    )
    base_df = table(
        spark, [*texts.items(), (3, texts[3]), (None, long_text), (None, "alone")]
    )
    docs_df = with_conflicting_columns(base_df, "node", "copy", "component_id")
    groups = brute_force_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    actual = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    expected = [*groups.items(), (3, 3), (None, 10), (None, None)]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert sorted(ids, key=repr) == sorted(
        [*set(groups.values()), None, None], key=repr
    )
    assert drop_near_duplicates(table(spark, [])).collect() == []
