"""Allowing or blocking URLs: by rules where one fits, else by boosted trees on lexical features.

Only built-in functions are used, and judging needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from touchline.llm.boosting import NUM_TREES, BoostedTrees, fit_trees
from touchline.llm.columns import pack_row, text_or_empty, unpack_row
from touchline.llm.sampling import sample_by_hash
from touchline.sources.scratch import materialize, staged

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 50_000

# Words in a host name that mark advertising, gambling, adult and pill sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_SUFFIXES = ("top_domain", "domain", "subdomain", "file_type")
# A suffix's record is pulled towards "no evidence" as if by so many more examples.
_SUFFIX_SMOOTHING = 2


@dataclass(frozen=True)
class UrlModel:
    """The trees, and the record of each suffix: at most four rows of two numbers per example."""

    trees: BoostedTrees
    suffix_records: DataFrame


def seed_labels(
    pages: DataFrame, rules: Mapping[str, str], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label URLs (``url``, ``blocked``) where nobody has done so by hand.

    A URL gets its rule's verdict; without a rule it is blocked if its host has a spam word.
    """
    urls = _with_host_and_path(pages.select(text_or_empty("url").alias("url")))
    spam = arrays_overlap(
        split("host", "[^a-z]+"), lit([*spam_words]).cast("array<string>")
    )
    blocked = coalesce(_matching_rule(rules)["verdict"] == BLOCK, spam)
    return urls.select("url", blocked.alias("blocked"))


def train_url_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, trees: int = NUM_TREES
) -> UrlModel:
    """Learn from the ``max_examples`` distinct rows (``url``, ``blocked``) with the least hashes.

    Rows with a null in either column are skipped. Half of the examples give the suffixes their
    records and the other half fits the trees, so that no feature holds the example's own label.
    """
    known = labelled.select("url", col("blocked").cast("int").alias("label")).dropna()
    with staged(
        _with_host_and_path(sample_by_hash(known, xxhash64("url"), max_examples))
    ) as sample:
        for_records = pmod("draw", lit(2)) == 0
        leaning = F.sum(2 * col("label") - 1) / (count("*") + _SUFFIX_SMOOTHING)
        records = materialize(
            sample.filter(for_records)
            .select(explode(array(*_suffix_keys())).alias("suffix"), "label")
            .groupBy("suffix")
            .agg(leaning.alias("record"))
        )
        with staged(_with_features(sample.filter(~for_records), records)) as examples:
            return UrlModel(
                fit_trees(examples, [*lexical_features(), *_SUFFIXES], trees), records
            )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_chance`` for ``url``.

    ``rules`` maps texts like ``example.org/news/`` to ``allow`` or ``block``. A rule fits its host
    and all subdomains if the URL's path starts with its own. The longest wins, then the first
    listed. Without one, a URL is blocked if its chance is above ``threshold``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lower-cased, and the
    path on to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``; the model judges
    these too. Every row is judged on its own, repeated or not. Other columns pass through, except
    those with the results' names. No rows give none.
    """
    urls = _with_host_and_path(
        pages.select(pack_row(), text_or_empty("url").alias("url"))
    )
    scored = _with_features(urls, model.suffix_records).withColumns(
        {"fitting": _matching_rule(rules), "chance": model.trees.probability()}
    )
    by_model = when(col("chance") > threshold, BLOCK).otherwise(ALLOW)
    return unpack_row(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", by_model),
        block_chance=col("chance"),
    )


def lexical_features() -> dict[str, Column]:
    """What the text of a URL shows, for rows with its ``url``, ``host`` and ``path``."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count(host, "[^.]+"),
        "path_depth": _count(path, "[^/]+"),
        "host_hyphens": _count(host, "-"),
        "digit_ratio": _count(url, "[0-9]") / greatest(F.length(url), lit(1)),
        "host_digit_ratio": _count(host, "[0-9]") / greatest(F.length(host), lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(query, "[^&]+"),
        "tracking_parameters": _count(query, "(?:^|&)(?:utm_|ref=)"),
    }


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host = translate(
        regexp_extract("url", _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return urls.withColumns(
        {"host": host, "path": regexp_extract("url", _URL_PATTERN, 2)}
    )


def _matching_rule(rules: Mapping[str, str]) -> Column:
    options = []
    for rule in sorted(rules, key=len, reverse=True):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule} must be {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        in_domain = (col("host") == host.lower()) | col("host").endswith(
            f".{host.lower()}"
        )
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        options.append(when(in_domain & col("path").startswith(slash + path), outcome))
    return coalesce(*options, lit(None).cast("struct<rule: string, verdict: string>"))


def _suffix_keys() -> list[Column]:
    endings = [substring_index("host", ".", -labels) for labels in (1, 2, 3)]
    endings.append(regexp_extract("path", r"\.([^./]*)\z", 1))
    return [xxhash64(lit(name), ending) for name, ending in zip(_SUFFIXES, endings)]


def _with_features(urls: DataFrame, suffix_records: DataFrame) -> DataFrame:
    for name, key in zip(_SUFFIXES, _suffix_keys()):
        urls = urls.withColumn("suffix", key).join(
            broadcast(suffix_records), "suffix", "left"
        )
        urls = urls.withColumn(name, coalesce("record", lit(0.0))).drop(
            "suffix", "record"
        )
    return urls.withColumns(lexical_features())


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = array_remove(array_distinct(split(text, "")), "")
    length = F.length(text)
    shares = transform(
        characters, lambda one: 1 - F.length(replace(text, one)) / length
    )
    return aggregate(shares, lit(0.0), lambda bits, share: bits - share * log2(share))
