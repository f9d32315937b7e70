"""Storage formats for crawled pages: crawl logs and site mirrors.

A crawl log is a set of UTF-8 JSON Lines files with one record per fetch. Storing many fetches per
file keeps directory listings small and the data splittable at any scale. JSON preserves line
breaks, quotes and the difference between an empty page and a null one. A mirror has one HTML file
per page, which suits a few leagues saved by a download tool.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    timestamp_add,
    unix_seconds,
    when,
    xxhash64,
)

from touchline.sources.site import DEFAULT_SITE, HTTP_OK, Site
from touchline.sources.tables import SITE_PAGES

_CRAWL_LOG_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}


def write_crawl_log(fetches: DataFrame, path: str) -> None:
    """Write fetch records to a new directory as JSON Lines."""
    fetches.select(SITE_PAGES.columns).write.options(**_CRAWL_LOG_OPTIONS).json(path)


def read_crawl_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all fetch records. Malformed lines fail the read rather than being silently lost."""
    reader = spark.read.schema(SITE_PAGES.schema).options(**_CRAWL_LOG_OPTIONS)
    return reader.options(mode="FAILFAST", maxStringLen=2**31 - 1).json(path)


def read_mirror(spark: SparkSession, path: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Read ``league/NAME/index.html``, ``team/NAME/SEASON.html`` and ``player/ID.html``.

    Each file becomes one successful fetch, timestamped with its modification time (in UTC). Any
    other HTML file uses its file path as its URL.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    page_pattern = (
        r"(/league/[^/]+/(?=index\.html\z)|/(?:team/[^/]+|player)/[^/]+(?=\.html\z))"
    )
    url_path = replace(regexp_extract("path", page_pattern, 1), lit(" "), lit("%20"))
    url = when(url_path != "", concat(lit(site.address.rstrip("/")), url_path))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        xxhash64("path").alias("fetch_id"),
        coalesce(url, "path").alias("url"),
        lit(HTTP_OK).alias("http_status"),
        col("content").cast("string").alias("html"),
        timestamp_add("SECOND", unix_seconds("modificationTime"), epoch).alias(
            "fetched_at"
        ),
    )
