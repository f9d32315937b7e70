"""Fuzzy name matching within an edit distance of two, without a cross join.

If a reference name is split into three segments, two edits leave at least one intact. That segment
also appears in the misspelt name: as its prefix, as its suffix, or in the middle shifted by at most
one character. An equi-join on the segments therefore finds every match, with a fixed number of rows
per name regardless of its length.

Segments shared by many reference names are hot keys that would produce too many candidates. Those
names are matched on patterns instead, which have a wildcard at each edit. All names with the same
pattern are equally good matches, so they are reduced to one representative before the join, and the
cost stays linear in the number of names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from touchline.operators.joins import lookup
from touchline.operators.top import top_n
from touchline.session import get_parallelism
from touchline.sources.scratch import materialize

MAX_EDITS = 2
CROWD = 64

# A Unicode noncharacter, reserved for internal use.
_WILDCARD = chr(0xFFFF)
# Each edit is (text to insert, number of characters to remove).
_SUBSTITUTION = (_WILDCARD, 1)
_INSERTION = (_WILDCARD, 0)
_DELETION = ("", 1)


def fuzzy_join(
    names: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows with equal ``keys`` and a ``spelling`` at most ``MAX_EDITS`` edits apart.

    The result has the other columns of both sides, and the Levenshtein ``distance``.
    """
    return _filter_by_edit_distance(
        _join_on_segments(names, _with_segment_hashes(reference), keys)
    )


def best_fuzzy_matches(
    names: DataFrame, reference: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return each row's closest ``fuzzy_join`` match, breaking ties by the lowest ``label_col``.

    ``reference`` must contain only the keys, ``spelling`` and the label column.
    """
    matches = _filter_by_edit_distance(
        candidate_pairs(names, reference, keys, label_col)
    )
    return top_n(matches, names.drop("spelling").columns, ["distance", label_col], 1)


def candidate_pairs(
    names: DataFrame, reference: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Generate a bounded number of candidate pairs per name, including its closest match."""
    segment_keys = [*keys, "piece"]
    ref_segments = _with_segment_hashes(reference)
    segment_counts = ref_segments.groupBy(segment_keys).count()
    hot_segments = materialize(
        segment_counts.filter(col("count") > CROWD).select(segment_keys)
    )
    if hot_segments.isEmpty():
        return _join_on_segments(names, ref_segments, keys)

    def filter_by_hot_segments(df: DataFrame, misspelt: bool) -> DataFrame:
        return (
            _with_segment_hashes(df, misspelt)
            .join(hot_segments, segment_keys)
            .select(df.columns)
            .distinct()
        )

    representatives = (
        _with_variant_hashes(
            filter_by_hot_segments(reference, misspelt=False), [_SUBSTITUTION]
        )
        .groupBy(*keys, "pattern")
        .agg(
            F.min(struct(label_col, col("spelling").alias("known_spelling"))).alias(
                "lowest"
            )
        )
        .select(*keys, "pattern", "lowest.*")
    )
    patterns = _with_variant_hashes(
        filter_by_hot_segments(names, misspelt=True),
        [_SUBSTITUTION, _INSERTION, _DELETION],
    )
    pattern_pairs = lookup(
        patterns, representatives.hint("merge"), [*keys, "pattern"]
    ).drop("pattern")
    segment_pairs = _join_on_segments(
        names, ref_segments.join(hot_segments, segment_keys, "left_anti"), keys
    )
    return segment_pairs.unionByName(pattern_pairs).distinct()


def _join_on_segments(
    names: DataFrame, ref_segments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    reference = ref_segments.withColumnRenamed("spelling", "known_spelling")
    # Force a sort-merge join: the planner underestimates the exploded rows and would broadcast them.
    pairs = _with_segment_hashes(names, misspelt=True).join(
        reference.hint("merge"), [*keys, "piece"]
    )
    return pairs.drop("piece")


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    return (
        pairs.withColumn(
            "distance", levenshtein("spelling", "known_spelling", MAX_EDITS)
        )
        .filter(col("distance") >= 0)
        .drop("spelling", "known_spelling")
        .distinct()
    )


def _with_segment_hashes(df: DataFrame, misspelt: bool = False) -> DataFrame:
    """Explode each spelling into the hashes of its three segments.

    If ``misspelt``, cover every length and shift that the correct name could have.
    """
    text = col("spelling")
    length = col("_length")
    tolerance = MAX_EDITS if misspelt else 0
    lengths = explode(sequence(F.length(text) - tolerance, F.length(text) + tolerance))
    affix_length = (length / 3).cast("int")
    shifts = (-1, 0, 1) if misspelt else (0,)
    segments = [
        ("start", left(text, affix_length)),
        *(
            (
                "middle",
                substr(text, affix_length + shift + 1, length - 2 * affix_length),
            )
            for shift in shifts
        ),
        ("end", right(text, affix_length)),
    ]
    hashes = array(
        *(xxhash64(lit(position), length, segment) for position, segment in segments)
    )
    with_lengths = df.withColumn("_length", lengths)
    return with_lengths.select(
        *df.columns, explode(array_distinct(hashes)).alias("piece")
    )


def _with_variant_hashes(df: DataFrame, edits: Sequence[tuple[str, int]]) -> DataFrame:
    """Explode each spelling into the hashes of all variants within two of the given edits."""

    def expand_variants(variants: Column) -> Column:
        def generate_single_edits(text: Column) -> Column:
            def apply_edits_at(position: Column) -> Column:
                return array(
                    *(
                        overlay(text, lit(replacement), position, length)
                        for replacement, length in edits
                    )
                )

            return flatten(
                transform(sequence(lit(1), F.length(text) + 1), apply_edits_at)
            )

        return array_union(
            variants, flatten(transform(variants, generate_single_edits))
        )

    variants = array("spelling")
    for _ in range(MAX_EDITS):
        variants = expand_variants(variants)
    repartitioned = df.repartition(get_parallelism(df.sparkSession), *df.columns)
    return repartitioned.withColumn(
        "pattern", explode(transform(variants, lambda x: xxhash64(x)))
    )
