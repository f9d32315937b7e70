"""Temperature mixing: even out the sources of a corpus within a token budget.

A source's weight is its share of all tokens raised to an exponent, and normalised. An exponent of
1 leaves the corpus as it is, and 0 weighs all sources alike. Only built-in functions are used.
"""

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from touchline.llm.columns import pack_row, unpack_row, word_count
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize

TARGET_ENTROPY = 0.95
MAX_EPOCHS = 4.0
BLOCK_ROWS = 256

# One aggregate evaluates every midpoint that the next six halvings can ask for.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
# The leading bits of a block's draw, by which a large source's running total is split up.
_SECTION_BITS = 12


def mix_sources(
    documents: DataFrame,
    tokens: Column | None = None,
    budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """One row per use of a document, so that every ``source`` fills its share of the budget.

    ``tokens`` counts a document's tokens; by default its words. Every document costs one at
    least, also if its text is null or empty. See ``source_weights`` for the budget and the limits.

    A source's documents are hashed into blocks of about ``block_rows`` at most. Each epoch goes
    through all its blocks in a new order, until the next document would exceed the source's
    budget. So the uses of two documents of one source differ by one at most.

    Adds ``n_tokens``, ``weight`` (of the source), ``epoch`` (from 0) and ``progress`` (the part of
    the source's budget spent before), replacing columns of those names. Reading the result in
    order of ``progress`` interleaves the sources at their weights. A null source is a source of its
    own; repeated rows and rows without a ``doc_id`` are documents like any other. The result
    depends on the rows and the seed alone, and no rows give none.
    """
    largest = documents.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    cost = greatest(word_count() if tokens is None else tokens, lit(1)).cast("long")
    rows = (
        # Inside a struct, a null source joins like any other.
        documents.select(
            pack_row(), struct("source").alias("source"), cost.alias("n_tokens")
        )
        .withColumn("draw", xxhash64(lit(seed), "row.doc_id", "n_tokens"))
        .withColumn("block", pmod("draw", lit(math.ceil(largest / block_rows))))
    )
    blocks = materialize(
        rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    )
    sources = blocks.groupBy("source").agg(F.sum("size").alias("tokens"))
    weights = source_weights(sources, budget, target_entropy, max_epochs)
    visits = _expand_block_epochs(lookup(blocks, weights, ["source"]), seed)

    in_block = _exclusive_running_sum(
        "n_tokens", ["source", "block"], ["draw", "n_tokens"]
    )
    uses = rows.withColumn("in_block", in_block).join(visits, ["source", "block"])
    spent = col("spent") + col("in_block")
    return unpack_row(
        uses.filter(spent + col("n_tokens") <= col("budget")),
        n_tokens=col("n_tokens"),
        weight=col("weight"),
        epoch=col("epoch"),
        progress=spent / col("budget"),
    )


def source_weights(
    sources: DataFrame,
    budget: int | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to one row per source with its ``tokens``.

    The exponent is the largest from 0 to 1 at which the weights' entropy reaches
    ``target_entropy``, given as a part of the entropy of equal weights. If that would go through
    some source more than ``max_epochs`` times, it is the smallest that doesn't. The budget of all
    sources together is by default the size of the corpus.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must be between 0 and 1")
    sources = materialize(sources)
    count, total = sources.agg(F.count("*"), coalesce(F.sum("tokens"), lit(1))).first()
    budget = total if budget is None else budget
    share = col("tokens") / total
    exponent, scale = 1.0, 1.0
    if count:
        if budget > max_epochs * total:
            raise ValueError(
                f"{budget} tokens are more than {max_epochs} epochs of the corpus"
            )
        exponent, scale = _bisect_exponent(
            sources.select(share.alias("share")),
            target_entropy * math.log(count),
            max_epochs * total / max(budget, 1),
        )
    weight = F.pow(share, exponent) / scale
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _bisect_exponent(
    shares: DataFrame, entropy: float, max_boost: float
) -> tuple[float, float]:
    """The exponent, and the sum of the shares raised to it. Entropy and boost fall as it rises."""

    def too_high(trial: Row) -> bool:
        return trial.entropy < entropy and trial.boost <= max_boost

    steps = 2**_BISECTIONS_PER_PASS
    low = 0.0
    width = 1.0
    for _ in range(_PASSES):
        width /= steps
        trials = _evaluate_exponents(shares, low, width, steps)
        above = bisect_left(trials, True, lo=1, key=too_high)
        if above > steps:
            return trials[-1].exponent, trials[-1].scale
        low = trials[above - 1].exponent
    chosen = (
        trials[above - 1] if trials[above - 1].boost <= max_boost else trials[above]
    )
    return chosen.exponent, chosen.scale


def _evaluate_exponents(
    shares: DataFrame, low: float, width: float, steps: int
) -> list[Row]:
    """For each exponent the weights' entropy, and their ``boost`` of the smallest source."""
    exponents = transform(sequence(lit(0), lit(steps)), lambda step: low + step * width)
    raised = F.pow("share", "exponent")
    scale = F.sum(raised)
    trials = (
        shares.withColumn("exponent", explode(exponents))
        .groupBy("exponent")
        .agg(
            scale.alias("scale"),
            (log(scale) - F.sum(raised * log(raised)) / scale).alias("entropy"),
            (F.max(raised / col("share")) / scale).alias("boost"),
        )
    )
    return sorted(trials.collect())


def _expand_block_epochs(blocks: DataFrame, seed: int) -> DataFrame:
    """Each block in each epoch that reaches it, with the tokens its source has ``spent`` before."""
    last_epoch = expr("int((budget - 1) div tokens)")
    turns = (
        blocks.filter(col("budget") > 0)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "source", "epoch", "block"))
        .withColumn("section", shiftright("turn", 64 - _SECTION_BITS))
    )
    section = ["source", "epoch", "section"]
    sections = (
        turns.groupBy(*section)
        .agg(F.sum("size").alias("size"))
        .select(
            *section,
            _exclusive_running_sum("size", ["source", "epoch"], ["section"]).alias(
                "start"
            ),
        )
    )
    in_section = _exclusive_running_sum("size", section, ["turn", "block"])
    spent = col("epoch") * col("tokens") + col("start") + in_section
    visits = turns.join(sections, section).withColumn("spent", spent)
    return visits.filter(col("spent") < col("budget")).select(
        "source", "block", "epoch", "spent", "weight", "budget"
    )


def _exclusive_running_sum(amount: str, group: list[str], order: list[str]) -> Column:
    so_far = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(so_far) - col(amount)
