"""Archive crawled pages as WARC with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    lit,
    lpad,
    make_valid_utf8,
    map_from_arrays,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from stagewise.llm.corpus import clean_text
from stagewise.llm.warc import read_warc, write_warc
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

# The profile that the WARC 1.1 standard defines for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_HEADERS = {"page_id": "Page-ID", "response_id": "Refers-To-Page-ID"}


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the convention in web archives."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in (1, 11, 21, 31)
        ]
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return transform(array(sha1(payload)), hex_to_base32)[0]


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> int:
    """Write one WARC record per page to the new directory ``path`` and return the record count.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. Among pages with the same payload, the one with the
    smallest id is a ``response``. The others are ``revisit`` records, which reference it and contain only their HTTP
    headers. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows are each written
    with the same record type. A page with a null id is a response only if all pages with its payload have null ids.
    """
    payload = clean_text("html").cast("binary")
    page_id = col("page_id").cast("long").alias("page_id")
    join_key = struct(page_id, payload_digest(payload).alias("digest")).alias("key")
    keyed_pages = pages.select(
        join_key,
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
    )
    with_response_ids = keyed_pages.join(
        _find_revisits(stash(keyed_pages.select("key.*"))), "key", "left"
    )
    return write_warc(
        _to_warc_records(with_response_ids, captured_at or datetime.now(UTC)), path
    )


def read_page_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` and payload metadata.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from ``payload``. For a revisit, ``payload``
    is null, both values come from the headers, and ``refers_to`` is the id of the page that stores the payload.
    """

    def read_records(
        record_type: str, payload: Column, size: Column, digest: Column
    ) -> DataFrame:
        return read_warc(
            spark, path, col("record_type") == record_type, PAGE_HEADERS
        ).select(
            col("page_id").cast("long"),
            col("target_uri").alias("url"),
            "record_type",
            col("response_id").cast("long").alias("refers_to"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            payload.alias("payload"),
        )

    payload = col("payload")
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1)
    responses = read_records(
        "response", payload, octet_length(payload), payload_digest(payload)
    )
    return responses.union(
        read_records(
            "revisit",
            lit(None),
            content_length,
            substring_index("payload_digest", ":", -1),
        )
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return all but the first page for each payload. The result is materialized so that Spark knows its size."""
    first_pages = digests.groupBy("digest").agg(
        F.min("page_id").alias("response_id"), count("*").alias("pages")
    )
    revisits = lookup_join(digests, first_pages.filter("pages > 1"), "digest").filter(
        "NOT page_id <=> response_id"
    )
    return stash(
        revisits.select(
            struct("page_id", "digest").alias("key"), "response_id"
        ).distinct()
    )


def _to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = isnotnull("response_id")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("key.page_id", captured_at),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "key.digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _build_record_id("response_id", captured_at)
        ),
        PAGE_HEADERS["page_id"]: col("key.page_id").cast("string"),
        PAGE_HEADERS["response_id"]: col("response_id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_head = format_string(http_head_template, octet_length("payload")).cast(
        "binary"
    )
    return pages.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )


def _build_record_id(page_id_col: str, captured_at: datetime) -> Column:
    """Derive a UUIDv8 from the page id, payload digest and capture time, so a revisit can compute its response's id."""
    hex_digest = md5(
        concat_ws(
            " ",
            col(page_id_col).cast("string"),
            "key.digest",
            lit(captured_at.isoformat()),
        )
    )
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
