"""A byte-pair encoding (BPE) vocabulary with an exact dynamic programming encoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of
a word therefore has a unique last token: the only token ending there that is compatible with the
last token of the preceding prefix. Encoding replays no merges and is linear in the word length.
"""

import json
import math
import re
from collections.abc import Callable, Hashable
from functools import cache, partial
from pathlib import Path
from struct import pack
from typing import Any

from tokenizers import Tokenizer

MAX_CACHE_ENTRIES = 2**19

# Unicode White_Space characters and Latin-1 letters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Split before whitespace and after a word's letters so that encodings can be cached per word.
_WORD = re.compile(
    f"[{_SPACE}]*+(?:[{_LETTERS}]++(?=[\n -~])|[^{_SPACE}]+)|[{_SPACE}]+"
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_SPACING_PROBE = "One  two.\n\nThree,x\t4 five?! it's a1 \n"

# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Code point offset that marks a word's last symbol in vocabularies with an end-of-word suffix.
_WORD_END = 0x200

# Model and added-token options that would produce different ids from this encoder.
_UNSUPPORTED_OPTIONS = (
    "dropout continuing_subword_prefix ignore_merges single_word lstrip rstrip".split()
)


class _BoundedCache(dict):
    """A memoization cache with dict-speed lookups, cleared when it reaches the size limit."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


# Transitions by symbol, and the (token, length) matches ending at this state, longest first.
State = tuple[_BoundedCache, list[tuple[int, int]]]


def suffix_automaton(tokens: dict[str, int]) -> State:
    """Return the start state of a lazily built Aho-Corasick automaton over the tokens.

    Each state represents the longest suffix of the input so far that is a prefix of some token.
    """
    prefixes = {text[:end] for text in tokens for end in range(len(text) + 1)}

    @cache
    def get_state(suffix: str) -> State:
        candidates = (suffix[start:] for start in range(len(suffix)))
        matches = [(tokens[text], len(text)) for text in candidates if text in tokens]
        return _BoundedCache(partial(get_next_state, suffix)), matches

    def get_next_state(suffix: str, symbol: str) -> State:
        suffix += symbol
        while suffix not in prefixes:
            suffix = suffix[1:]
        return get_state(suffix)

    return get_state("")


class Vocabulary:
    """A byte-level BPE model in ``tokenizer.json`` format, with an optional end-of-word suffix.

    Normalization and pre-tokenization are delegated to the ``tokenizers`` package so that they use
    its Unicode tables. The package never receives the vocabulary or the merges.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._refuse_unsupported(spec)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._names = {
            token_id: name
            for name, token_id in (model["vocab"] | self._special).items()
        }
        self._decodes_bytes = spec["decoder"] is not None
        self._word_end = _WORD_END if model["end_of_word_suffix"] else 0
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._tokens = self._reachable_tokens(model)
        self._plain_symbols = self._probe_plain_symbols()

    def spellings(self) -> tuple[list[bytes | None], bytes]:
        """Return the decoded bytes for each token id, and the separator between tokens."""
        names = [self._names.get(token_id) for token_id in range(max(self._names) + 1)]
        decoded = [None if name is None else self._spelling(name) for name in names]
        return decoded, b"" if self._decodes_bytes else b" "

    def encoder(self) -> Callable[[str], bytes]:
        """Return a caching function that encodes text as little-endian 32-bit token ids."""
        pair_cache = _BoundedCache(lambda pair: self.compatible(*pair))
        piece_cache = _BoundedCache(
            partial(self._encode_piece, suffix_automaton(self._tokens), pair_cache)
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        @_BoundedCache
        def word_cache(word: str) -> bytes:
            if _PLAIN_WORD.fullmatch(word):
                return piece_cache[word.translate(self._plain_symbols)]
            return b"".join(map(piece_cache.__getitem__, self._pieces(word)))

        def encode(text: str) -> bytes:
            return b"".join(
                (
                    pack("<I", self._special[segment])
                    if index % 2
                    else b"".join(map(word_cache.__getitem__, _WORD.findall(segment)))
                )
                for index, segment in enumerate(special_pattern.split(text))
            )

        return encode

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether the concatenated text of two tokens encodes to exactly that pair.

        Undoes the merges that built them in reverse order. The pair is incompatible if the
        subtokens on either side of the boundary would have merged with each other first.
        """
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _encode_piece(
        self, start_state: State, pair_cache: _BoundedCache, piece: str
    ) -> bytes:
        """Encode a piece by finding the last token of each prefix, then backtracking by length."""
        transitions, _ = start_state
        last_tokens: list = [None]
        for symbol in piece[:-1] + chr(ord(piece[-1]) + self._word_end):
            transitions, matches = transitions[symbol]
            for match in matches:
                token, length = match
                previous = last_tokens[-length]
                if previous is None or pair_cache[previous[0], token]:
                    last_tokens.append(match)
                    break

        tokens, end = [], len(piece)
        while end:
            token, length = last_tokens[end]
            tokens.append(token)
            end -= length
        return pack(f"<{len(tokens)}I", *reversed(tokens))

    def _pieces(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _spelling(self, name: str) -> bytes:
        if self._decodes_bytes and name not in self._special:
            return bytes(map(_BYTE_OF_SYMBOL.__getitem__, name))
        return name.encode()

    def _probe_plain_symbols(self) -> dict[int, str]:
        """Map the space and Latin letters to symbols so most words can skip the pre-tokenizer."""
        symbols = {ord(" "): self._pieces(" a")[0][:-1]}
        for letter in filter(_PLAIN_WORD.fullmatch, map(chr, range(256))):
            (piece,) = self._pieces(f"a{letter}a")
            symbols[ord(letter)] = piece[1:-1]
        return symbols

    def _reachable_tokens(self, model: dict) -> dict[str, int]:
        """Record the merge that builds each token; return reachable token ids by symbol string."""
        ids, symbols = model["vocab"], {}
        for symbol in _BYTE_OF_SYMBOL:
            word_end_id = ids[symbol + (model["end_of_word_suffix"] or "")]
            symbols |= {
                ids[symbol]: symbol,
                word_end_id: chr(ord(symbol) + self._word_end),
            }
        self._origins.update((token, (-1, token, token)) for token in symbols)

        defined_ids = set(symbols)
        for rank, merge in enumerate(model["merges"]):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[head], ids[tail], ids[head + tail]
            if left not in defined_ids or right not in defined_ids:
                raise ValueError(
                    f"merge {rank} comes before the merges that make its parts"
                )
            defined_ids.add(token)
            self._merge_ranks[left, right] = rank
            # A token is unreachable if its own text doesn't encode to it.
            if (
                left in symbols
                and right in symbols
                and self.compatible(left, right, rank)
            ):
                symbols[token] = symbols[left] + symbols[right]
                self._origins[token] = (rank, left, right)
        return {text: token for token, text in symbols.items()}

    def _refuse_unsupported(self, spec: dict) -> None:
        model = spec["model"]
        decoder = spec["decoder"] or {"type": "ByteLevel"}
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        unsupported = (
            _UNSUPPORTED_OPTIONS + ["normalized"]
            if spec["normalizer"]
            else _UNSUPPORTED_OPTIONS
        )
        violations = [
            key
            for config in (model, *spec["added_tokens"])
            for key in unsupported
            if config.get(key)
        ]
        if violations or decoder["type"] != "ByteLevel":
            raise ValueError(
                f"unsupported tokenizer settings: {violations or decoder['type']}"
            )
        word_pieces = [
            piece
            for word in _WORD.findall(_SPACING_PROBE)
            for piece in self._pieces(word)
        ]
        if word_pieces != self._pieces(_SPACING_PROBE):
            raise ValueError(
                "the tokenizer must split before white space and after a word"
            )
