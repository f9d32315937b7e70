"""Finding and masking credentials in texts, with built-in functions only."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.functions.columns import bind
from touchline.llm import trigrams
from touchline.llm.columns import pack_row, prefix_scan, text_or_empty, unpack_row
from touchline.operators.joins import fits_broadcast
from touchline.sources.scratch import materialize

MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A Java regular expression that matches no empty text.

    The secret is its ``group``, which must end where the match ends. Matches are taken leftmost
    and without overlap; then those with a secret under ``min_length`` characters are dropped.
    A span covers just the secret, unless the rule asks for the ``whole_match``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES
# A report points at a whole assignment, name included, whereas a mask hides only its value.
REPORT_RULES = (
    tuple(replace(rule, whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each, by start and then by rule.

    Positions count code points from 0, end exclusive. Spans of different rules may overlap.

    A rule is tried only on the documents that the trigram index offers for it, or on all if it has
    no mandatory trigrams. ``index`` may be a stored ``trigrams.build_index`` of the documents;
    otherwise postings are built for the trigrams that the rules ask about.

    A null or empty text has no secrets. Every row is verified on its own text, repeated or not;
    one without a ``doc_id`` can't be indexed and is tried with all rules. Other columns pass
    through, except an earlier ``secrets``. No rows give none.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigrams.required_trigrams(rule.pattern))
    }
    rows = documents.select(pack_row(), trigrams.block_of(col("doc_id")).alias("block"))
    if queries:
        if index is None:
            asked = set().union(*(query.trigrams() for query in queries.values()))
            index = trigrams.build_index(documents, asked)
        offered = materialize(trigrams.candidates(index, list(queries.values())))
        offered = broadcast(offered) if fits_broadcast(offered) else offered
        rows = rows.join(offered, "block", "left")

    def is_candidate(rule: Rule) -> Column:
        if rule not in queries:
            return lit(True)
        doc_id = col("row.doc_id")
        bitmap = col("bitmaps")[list(queries).index(rule)]
        return doc_id.isNull() | (bitmap.bitwiseAND(trigrams.bit_of(doc_id)) != 0)

    text = text_or_empty("row.text")
    nothing = array().cast(_SPANS_TYPE)
    by_rule = (
        when(
            is_candidate(rule),
            when(text.rlike(rule.pattern), _find_spans(text, rule, number)),
        )
        for number, rule in enumerate(rules)
    )
    spans = sort_array(
        concat(nothing, *(coalesce(found, nothing) for found in by_rule))
    )
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def named(span: Column) -> Column:
        bounds = (span[edge].alias(edge) for edge in ("start", "end"))
        return struct(kinds[span["rule"]].alias("kind"), *bounds)

    return unpack_row(rows, secrets=transform(spans, named))


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """``find_secrets``, with each secret in ``text`` replaced; overlapping ones share a mask.

    The positions in ``secrets`` are those of the original text. A null text stays null.
    """
    secrets = col("secrets")

    def rebuilt(characters: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to_mask(secret: Column, place: Column) -> Column:
            kept = concat(between(reached[place], secret["start"]), lit(mask))
            return when(secret["start"] >= reached[place], kept)

        rest = between(element_at(reached, -1), size(characters))
        return concat(array_join(transform(secrets, up_to_mask), ""), rest)

    ends_so_far = prefix_scan(array_prepend(secrets["end"], 0), greatest)
    masked = bind(
        split("text", ""), lambda text: bind(ends_so_far, lambda at: rebuilt(text, at))
    )
    return find_secrets(documents, rules).withColumn(
        "text", when(size(secrets) > 0, masked).otherwise(col("text"))
    )


def _find_spans(text: Column, rule: Rule, number: int) -> Column:
    """A match ends after all the matches up to it and the gaps before them."""
    pattern = lit(rule.pattern)
    advances = zip_with(
        split(text, rule.pattern),
        regexp_extract_all(text, pattern, 0),
        lambda gap, match: length(gap) + coalesce(length(match), lit(0)),
    )

    def located(ends: Column) -> Column:
        return transform(
            regexp_extract_all(text, pattern, 0 if rule.whole_match else rule.group),
            lambda covered, place: struct(
                (ends[place] - length(covered)).alias("start"),
                lit(number).alias("rule"),
                ends[place].alias("end"),
            ),
        )

    long_enough = zip_with(
        bind(prefix_scan(advances, operator.add), located),
        regexp_extract_all(text, pattern, rule.group),
        lambda span, secret: when(length(secret) >= rule.min_length, span),
    )
    return F.filter(long_enough, lambda span: span.isNotNull())
