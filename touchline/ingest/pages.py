"""Filter, deduplicate and summarise the fetches of each URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    octet_length,
    posexplode,
    sha2,
    when,
)

from touchline.functions.embedded import script_payload, extract_scripts
from touchline.operators.top import top_n
from touchline.session import get_parallelism
from touchline.sources.site import DEFAULT_SITE, HTTP_OK, Site


def fetch_succeeded() -> Column:
    """Return a null-safe success predicate that is false for a timed-out fetch."""
    return col("http_status").eqNullSafe(HTTP_OK)


def newest_fetch_first() -> list[Column]:
    return [desc("fetched_at"), desc("fetch_id")]


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return successful fetches, repartitioned if there are too few partitions to use all cores.

    HTML compresses about 20x, so even a small file is expensive to decode in a single task.
    """
    parallelism = get_parallelism(fetches.sparkSession)
    pages = fetches.filter(fetch_succeeded())
    return (
        pages.repartition(parallelism, "fetch_id")
        if pages.rdd.getNumPartitions() < parallelism
        else pages
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL, without validating its HTML."""
    return top_n(fetches.filter(fetch_succeeded()), ["url"], newest_fetch_first(), 1)


def page_inventory(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the latest pages with their fetch counts and distinct version counts.

    Versions are counted by digest to avoid shuffling superseded HTML.
    """
    counts = (
        fetches.groupBy(
            "url", when(fetch_succeeded(), sha2("html", 256)).alias("digest")
        )
        .count()
        .groupBy("url")
        .agg(F.sum("count").alias("fetches"), count("digest").alias("versions"))
    )
    return (
        get_latest_pages(fetches)
        .join(counts.hint("shuffle_hash"), "url")
        .withColumn("kind", site.kind())
        .select("url", "kind", "fetch_id", "fetched_at", "fetches", "versions", "html")
    )


def page_digests(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return every fetch with the size and SHA-256 checksum of its HTML, for verifying copies."""
    return fetches.select(
        "fetch_id",
        "url",
        site.kind().alias("kind"),
        "http_status",
        "fetched_at",
        octet_length("html").cast("bigint").alias("html_bytes"),
        sha2("html", 256).alias("html_sha256"),
    )


def extract_embedded_payloads(pages: DataFrame) -> DataFrame:
    """Extract and unescape embedded literals, one row per page and script that contains one."""
    scripts = pages.select(
        "url", posexplode(extract_scripts("html")).alias("script_index", "script")
    )
    # Avoid a filter here: predicate pushdown would cause every payload to be decoded twice.
    non_null_payload = explode(array_compact(array(script_payload(col("script")))))
    return scripts.select("url", "script_index", non_null_payload.alias("payload"))
