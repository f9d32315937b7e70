import json
import os
import random
from collections.abc import Callable

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    needs_tokenizers,
    prose,
    table,
    with_conflicting_columns,
)
from touchline.llm import bpe
from touchline.llm.vocabulary import Vocabulary

pytestmark = needs_tokenizers


def tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def encoder(pair) -> Callable[[str], bytes]:
    return pair[0].encoder()


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("aab !.'s\n\x1c\xa0é") | st.text("ha", min_size=20))
def test_encoder_matches_reference_on_arbitrary_text(pair, encoder, text):
    assert np.frombuffer(encoder(text), "<u4").tolist() == reference_encode(
        pair[1], text
    )


def test_encoder_matches_reference_on_concatenated_tokens(pair, encoder):
    _, tokenizer = pair
    tokens = sorted(
        token.removesuffix("</w>").strip("Ġ") for token in tokenizer.get_vocab()
    )
    rng = random.Random(1)
    text = " ".join("".join(rng.choices(tokens, k=3)) for _ in range(20_000))
    text += " ".join(symbol * count for symbol in "a!-=." for count in range(1, 70))
    assert np.frombuffer(encoder(text), "<u4").tolist() == reference_encode(
        tokenizer, text
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_handles_edge_case_rows(spark, pair, packed):
    vocabulary, tokenizer = pair
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000), "ab" * 30_000])) | {
        None: "no id"
    }
    docs_df = with_conflicting_columns(
        table(spark, [*texts.items(), (3, texts[3])]), "token_ids"
    )
    result = bpe.decode(bpe.encode(docs_df, vocabulary, packed), vocabulary).collect()
    assert len(result) == len(texts) + 1
    assert bpe.round_trip(docs_df, vocabulary, packed).collect() == result
    for row in result:
        token_ids = (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        )
        assert token_ids == reference_encode(tokenizer, texts[row.doc_id])
        assert row.text == tokenizer.decode(token_ids, skip_special_tokens=False)
        assert row["a.b"] == "extra"
        if tokenizer.decoder is not None:
            assert row.text == (texts[row.doc_id] or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(spark, pair):
    vocabulary, tokenizer = pair
    tokens_df = table(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 160],)], "token_ids array<int>"
    )
    texts = [row.text for row in bpe.decode(tokens_df, vocabulary).collect()]
    assert texts == ["", "", tokenizer.decode([64, 160])]


def test_empty_input_returns_no_rows(spark, pair):
    assert bpe.decode(bpe.encode(table(spark, []), pair[0]), pair[0]).collect() == []


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    for section, setting, value in [
        ("model", "dropout", 0.1),
        ("pre_tokenizer", "use_regex", False),
    ]:
        unsupported_spec = spec | {section: spec[section] | {setting: value}}
        (tmp_path / "other.json").write_text(json.dumps(unsupported_spec))
        with pytest.raises(ValueError):
            Vocabulary(str(tmp_path / "other.json"))
