"""Resolving WARC revisit records of the server-not-modified profile to the content they stand for.

Such a record holds only the head of a 304 response. Its content is that of the latest earlier
full response for the same URL, provided their validators agree (RFC 9111, section 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import quoted_col
from rarecast.llm.frames import left_join_lookup, fits_broadcast, salt_join_keys
from rarecast.llm.kernels.archives import iter_record_batches
from rarecast.llm.text import let
from rarecast.session import checkpoint_to_parquet

RECORD_COLUMNS = (
    "record_id",
    "warc_type",
    "url",
    "captured_at",
    "profile",
    "refers_to",
    "payload_digest",
    "truncated",
    "http_status",
    "http_headers",
    "payload",
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Query parameters used for visitor tracking that do not affect the content.
TRACKING_PARAMETERS = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Headers that a 304 response cannot update: they describe its own connection or the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Time bucket width for the as-of join, in microseconds (about 72 minutes).
TIME_BUCKET_MICROS = 1 << 32
HEADER_TERMINATOR = "\r\n\r\n"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse plain or gzipped WARC files. Each task holds one file in memory at a time.

    A truncated file yields its records up to the cutoff, with any incomplete record flagged as
    ``truncated``. Corrupt gzip data raises an error, since subsequent records would be lost.
    """
    files_df = spark.read.format("binaryFile").load(path).select("content")
    return parse_records(files_df.mapInArrow(iter_record_batches, "record binary"))


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse raw WARC records, one per row, into the columns that :func:`resolve_revisits` reads.

    The output has ``RECORD_COLUMNS``: http_headers is an array of (name, value) and payload is binary.
    Missing fields are null. A record shorter than its Content-Length is flagged as ``truncated``.
    """

    # Latin-1 maps bytes to characters one to one, so character offsets equal byte offsets.
    def extract_headers(data: Column) -> Column:
        header_text = F.substring_index(data.cast("string"), HEADER_TERMINATOR, 1)
        return F.decode(header_text.cast("binary"), "ISO-8859-1")

    def extract_body(header_col: str, data_col: str, max_length: Column) -> Column:
        return F.substring(
            data_col, F.length(header_col) + len(HEADER_TERMINATOR) + 1, max_length
        )

    def get_warc_field(name: str) -> Column:
        value = F.regexp_extract("warc_head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.btrim(value, F.lit("<> \t")), F.lit(""))

    content_length = get_warc_field("Content-Length").try_cast("int")
    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    sections_df = (
        df.select(quoted_col(record_col).cast("binary").alias("raw"))
        .withColumn("warc_head", extract_headers(F.col("raw")))
        .withColumn("block", extract_body("warc_head", "raw", content_length))
        .withColumn("http_head", F.when(is_http, extract_headers(F.col("block"))))
    )
    is_incomplete = ~F.octet_length("block").eqNullSafe(
        F.coalesce(content_length, F.lit(-1))
    )
    status = F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1)
    parsed = F.struct(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Target-URI").alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Refers-To").alias("refers_to"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (get_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        status.try_cast("int").alias("http_status"),
        _parse_headers(F.col("http_head")).alias("http_headers"),
        extract_body("http_head", "block", F.octet_length("block")).alias("payload"),
    )
    # The generator blocks predicate pushdown; otherwise each filter would parse the record again.
    return sections_df.select(F.inline(F.array(parsed)))


def canonical_url(url: Column) -> Column:
    """Normalise a URL into a join key for captures of the same resource; null if not HTTP(S).

    Removes the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking
    parameters. Lowercases the host and sorts the remaining query parameters.
    """

    def extract_group(group: int) -> Column:
        pattern = r"(?i)^\s*https?://(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)\??([^#\s]*)"
        return F.regexp_extract(url, pattern, group)

    host = F.regexp_replace(F.lower(extract_group(1)), r"^www\.|\.?(:(80|443)?)?$", "")
    path = F.rtrim(extract_group(2), F.lit("/"))
    params = F.array_remove(F.split(extract_group(3), "&"), "")
    content_params = F.filter(params, lambda param: ~param.rlike(TRACKING_PARAMETERS))
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    return F.nullif(F.concat_ws("?", F.concat(host, path), query), F.lit(""))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per revisit: record_id, url, captured_at, canonical_url and its resolution.

    A full response has status 200, is not truncated, and was captured strictly earlier. The
    latest one is identified by response_id and response_at, with ties broken by the
    greatest record id. ``status`` is the first of these that applies:

    - ``other_profile``: the record is not a server-not-modified revisit
    - ``unplaced``: its URL or timestamp is missing or cannot be parsed
    - ``no_response``: there is no earlier full response
    - ``mismatch``: a validator, WARC-Refers-To or the payload digest does not match the response
    - ``unvalidated``: the two records have no validator in common
    - ``resolved``: only these rows include the merged http_headers and the payload

    Payloads of any size, including empty ones, are preserved and shuffled once. Skew by URL or
    response is handled. Duplicate revisits are preserved, while responses are
    deduplicated. Empty input returns no rows, and extra columns are ignored.
    """
    micros = F.unix_micros("captured_at")
    is_full = (F.col("warc_type") == "response") & (F.col("http_status") == 200)
    is_full = is_full & ~F.col("truncated").eqNullSafe(True) & micros.isNotNull()
    records_df = records_df.select(*RECORD_COLUMNS).withColumns(
        {"canonical_url": canonical_url(F.col("url")), "at": micros, "is_full": is_full}
    )
    metadata_df = records_df.filter(
        F.col("is_full") | (F.col("warc_type") == "revisit")
    ).drop("payload")
    metadata_df = checkpoint_to_parquet(metadata_df, "capture-heads")
    revisits_df = checkpoint_to_parquet(_with_latest_response(metadata_df), "revisits")

    content = F.struct(
        "record_id", "captured_at", "payload_digest", "http_headers", "payload"
    )
    responses_df = (
        records_df.filter("is_full")
        .select(_capture_key("at"), content)
        .toDF("source", "response")
    )
    source_keys_df = revisits_df.select("source").distinct()
    if fits_broadcast(source_keys_df, F.octet_length("source.canonical_url") + 64):
        responses_df = responses_df.join(
            F.broadcast(source_keys_df), "source", "left_semi"
        )
    revisits_df, responses_df, salt = salt_join_keys(
        revisits_df, responses_df, "source", F.struct("record_id", "at")
    )
    # Deduplicate responses and break timestamp ties using the same shuffle as the join.
    deduped_df = responses_df.groupBy("source", salt).agg(
        F.max("response").alias("response")
    )
    joined_df = revisits_df.join(deduped_df.hint("merge"), ["source", salt], "left")

    is_resolved = F.col("status") == "resolved"
    merged_headers = _merge_headers(
        F.col("response.http_headers"), F.col("http_headers")
    )
    return joined_df.withColumn("status", _revisit_status()).select(
        "record_id",
        "url",
        "captured_at",
        "canonical_url",
        "status",
        F.col("response.record_id").alias("response_id"),
        F.col("response.captured_at").alias("response_at"),
        F.when(is_resolved, merged_headers).alias("http_headers"),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )


def _capture_key(time_col: str) -> Column:
    """Return the (canonical URL, timestamp) join key, or null if either is null."""
    has_key = F.col("canonical_url").isNotNull() & F.col(time_col).isNotNull()
    return F.when(has_key, F.struct("canonical_url", F.col(time_col).alias("at")))


def _with_latest_response(metadata_df: DataFrame) -> DataFrame:
    """Return revisits with ``source`` set to the capture key of the latest earlier full response.

    Captures are first deduplicated by URL and timestamp. One window runs within each of a URL's time
    buckets and another over the bucket aggregates, so no task holds a hot URL's full history.
    """
    bucket_number = F.floor(F.col("at") / TIME_BUCKET_MICROS).alias("number")
    captures_df = (
        metadata_df.filter(_capture_key("at").isNotNull())
        .groupBy("canonical_url", "at")
        .agg(F.max(F.when(F.col("is_full"), F.col("at"))).alias("full_at"))
        .withColumn("slice", F.struct("canonical_url", bucket_number))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding_rows.partitionBy("slice.canonical_url").orderBy(
        "slice.number"
    )
    carryover_df = (
        captures_df.groupBy("slice")
        .agg(F.max("full_at").alias("full_at"))
        .select("slice", F.max("full_at").over(preceding_buckets).alias("full_at"))
        .dropna()
    )
    # Rows carried over from earlier buckets have a null timestamp, so they sort first in their bucket.
    preceding_captures = preceding_rows.partitionBy("slice").orderBy("at")
    sources_df = (
        captures_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("source_at", F.max("full_at").over(preceding_captures))
        .select(
            _capture_key("at").alias("capture"),
            _capture_key("source_at").alias("source"),
        )
        .dropna()
    )
    revisits_df = metadata_df.filter(F.col("warc_type") == "revisit").withColumn(
        "capture", _capture_key("at")
    )
    return left_join_lookup(
        revisits_df, sources_df, "capture", F.col("record_id"), small=False
    ).drop("capture")


def _parse_headers(header_text: Column) -> Column:
    unfolded = F.regexp_replace(header_text, r"\r?\n[ \t]+", " ")
    names, values = (
        F.regexp_extract_all(
            unfolded, F.lit(r"\n([^:\s]+):[ \t]*((?:[^\r\n]*[^\s])?)"), group
        )
        for group in (1, 2)
    )
    return F.arrays_zip(names, values).cast(
        "array<struct<name: string, value: string>>"
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _revisit_status() -> Column:
    def get_header_pair(name: str) -> list[Column]:
        header_cols = F.col("http_headers"), F.col("response.http_headers")
        return [F.get(_get_header_values(headers, name), 0) for headers in header_cols]

    etag, stored_etag = get_header_pair("etag")
    # A weak ETag matches its weak or strong form; a strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    last_modified, stored_last_modified = get_header_pair("last-modified")
    digests = [
        F.lower(column) for column in ("payload_digest", "response.payload_digest")
    ]
    same_algorithm = F.substring_index(digests[0], ":", 1) == F.substring_index(
        digests[1], ":", 1
    )
    # Each check is null unless both records have comparable values, and ``least`` skips nulls.
    validators_match = F.least(
        F.coalesce(etag_matches, last_modified == stored_last_modified),
        F.col("refers_to") == F.col("response.record_id"),
        F.when(same_algorithm, digests[0] == digests[1]),
    )
    return (
        F.when(
            ~F.col("profile").endswith(NOT_MODIFIED_PROFILE).eqNullSafe(True),
            "other_profile",
        )
        .when(_capture_key("at").isNull(), "unplaced")
        .when(F.col("response").isNull(), "no_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the revisit's allowed updates."""
    hop_names = F.split(
        F.lower(F.concat_ws(",", _get_header_values(new_headers, "connection"))),
        r"\s*,\s*",
    )

    def filter_updates(excluded: Column) -> Column:
        allowed = F.filter(
            new_headers,
            lambda header: ~F.array_contains(excluded, F.lower(header["name"])),
        )
        return F.coalesce(allowed, F.array())

    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~F.exists(
                updates["name"], lambda name: F.lower(name) == F.lower(header["name"])
            )

        return F.concat(
            F.coalesce(F.filter(stored_headers, is_retained), F.array()), updates
        )

    excluded_names = F.concat(F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), hop_names)
    return let(let(excluded_names, filter_updates), apply_updates)
