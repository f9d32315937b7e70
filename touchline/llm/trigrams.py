"""An inverted trigram index for prefiltering documents before regex matching.

Follows Cox, "Regular expression matching with a trigram index" (2012). Texts and queries are
lower-cased, so the index may return false positives but never false negatives.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    col,
    exists,
    explode,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    when,
)

from touchline.functions.columns import bind
from touchline.llm.columns import text_or_empty

# A subexpression that can match more strings than this is treated as a wildcard.
MAX_ALTERNATIVES = 32
MAX_CLASS_SIZE = 8

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Nested and intersected character classes, which Java parses differently from Python.
_JAVA_CLASSES = re.compile(r"&&|\[\^?\]?(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Combine the trigrams' posting bitmaps with bitwise AND and OR."""
        bitmaps = [
            postings[t] if isinstance(t, str) else t.evaluate(postings)
            for t in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def required_trigrams(pattern: str) -> Query | None:
    """Return a trigram query that every matching text satisfies, or None if none can be derived."""
    if _JAVA_CLASSES.search(pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def build_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build postings for every trigram in the documents, or only for the given ``trigrams``.

    Each row holds a ``trigram``, a ``block`` of 64 document ids and a ``bitmap`` of the documents
    containing it. This avoids skew by splitting a common trigram's postings into many small rows.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return array_distinct(regexp_extract_all(text, lit("(?=([ -~]{3}))")))
        return F.filter(
            lit(sorted(trigrams)).cast("array<string>"), lambda t: text.contains(t)
        )

    doc_id = col("doc_id")
    postings = documents.filter(doc_id.isNotNull()).select(
        explode(bind(lower(text_or_empty()), extract_trigrams)).alias("trigram"),
        block_of(doc_id).alias("block"),
        bit_of(doc_id).alias("bitmap"),
    )
    return postings.groupBy("trigram", "block").agg(bit_or("bitmap").alias("bitmap"))


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` containing candidate documents, with ``bitmaps`` (one per query)."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = {
        trigram: bit_or(when(col("trigram") == trigram, col("bitmap")).otherwise(0))
        for trigram in trigrams
    }
    bitmaps = array(*(query.evaluate(postings) for query in queries))
    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block")
    return blocks.agg(bitmaps.alias("bitmaps")).filter(
        exists("bitmaps", lambda bits: bits != 0)
    )


def block_of(doc_id: Column) -> Column:
    return shiftright(doc_id.cast("long"), 6)


def bit_of(doc_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )


def _all_of(terms: Iterable[Query | str | None]) -> Query | None:
    unique_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, unique_terms) if unique_terms else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    unique_terms = tuple(dict.fromkeys(terms))
    return None if None in unique_terms else Query(False, unique_terms)


def _one_of_strings(strings: set[str]) -> Query | None:
    """Build an OR query over the strings, skipping any made redundant by a substring in the set."""
    minimal = (
        text
        for text in sorted(strings)
        if not any(sub in text for sub in strings - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query | None:
    terms, prefixes = [], {""}
    for opcode, value in sequence:
        strings = _item_strings(opcode, value)
        if extended := _concat_string_sets(prefixes, strings):
            prefixes = extended
            continue
        terms.append(_one_of_strings(prefixes))
        prefixes = strings or {""}
        if strings:
            continue
        if opcode is syntax.BRANCH:
            terms.append(_any_of(map(_sequence_query, value[1])))
        elif opcode is syntax.SUBPATTERN or (opcode in _REPEATS and value[0] > 0):
            terms.append(_sequence_query(value[-1]))
    return _all_of([*terms, _one_of_strings(prefixes)])


def _concat_string_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_string_sets(
    string_sets: Iterable[set[str] | None], limit: int
) -> set[str] | None:
    string_sets = list(string_sets)
    strings = set().union(*string_sets) if all(string_sets) else set()
    return strings if 0 < len(strings) <= limit else None


def _sequence_strings(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(
        _concat_string_sets, (_item_strings(*item) for item in sequence), {""}
    )


def _item_strings(opcode: object, value) -> set[str] | None:
    """Enumerate the lower-cased strings that a parsed regex item can match.

    Returns None unless they form a small set of printable ASCII strings.
    """
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if " " <= chr(value) <= "~" else None
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_CLASS_SIZE:
        code_points = range(value[0], value[1] + 1)
        return _union_string_sets(
            (_item_strings(syntax.LITERAL, code) for code in code_points),
            MAX_CLASS_SIZE,
        )
    if opcode is syntax.IN:
        return _union_string_sets(
            (_item_strings(*member) for member in value), MAX_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union_string_sets(map(_sequence_strings, value[1]), MAX_ALTERNATIVES)
    if opcode is syntax.SUBPATTERN:
        return _sequence_strings(value[-1])
    if opcode in _REPEATS and value[1] <= MAX_CLASS_SIZE:
        min_repeats, max_repeats, item = value
        counts = range(min_repeats, max_repeats + 1)
        return _union_string_sets(
            (_sequence_strings([*item] * count) for count in counts), MAX_ALTERNATIVES
        )
    return {""} if opcode in _ZERO_WIDTH else None
