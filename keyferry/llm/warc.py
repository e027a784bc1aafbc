"""Resolve "not modified" WARC revisit records to their original responses.

A crawler that gets status 304 stores only the headers. The payload is that of the latest earlier full response
for the same page, provided that the validators match. As in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4),
the new headers then replace the stored ones, except for hop-by-hop and payload headers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyferry.functions.expressions import (
    first_matching_label,
    alias_exprs,
    struct_expr,
)
from keyferry.llm.frames import let
from keyferry.operators.ordered import with_block_windows, max_before
from keyferry.storage.scratch import materialize

# Headers that apply to a single connection, and headers that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters that only track a visit and do not identify a page.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
_URL = r"(?is)^\s*https?://(?:[^/?#@]*@)?([^/?#]*?)\.?(?::(?:80|443)?)?(/[^?#]*?)?(?:\?([^#]*?))?(?:#.*)?\s*$"


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column that holds one uncompressed WARC record per row.

    Returns ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``, ``payload_digest`` and
    ``truncated``, plus the HTTP message's ``status``, raw ``header_lines`` and ``payload``. Fields missing from
    a null or malformed record are null. A record shorter than its declared length is flagged as truncated.
    """

    def extract_header(data: Column) -> Column:
        return F.substring_index(data.cast("string"), _BLANK_LINE, 1)

    def extract_body(data_col: str, header_col: str, max_length: Column) -> Column:
        return F.substring(
            data_col, F.octet_length(header_col) + len(_BLANK_LINE) + 1, max_length
        )

    def get_warc_field(name: str) -> Column:
        return _get_header_value(F.col("warc_head"), name)

    content_length = get_warc_field("Content-Length").try_cast("int")
    parts = records.select(F.col(column).cast("binary").alias("whole")).withColumn(
        "warc_head", extract_header(F.col("whole"))
    )
    parts = parts.withColumn(
        "block",
        extract_body(
            "whole", "warc_head", F.coalesce(content_length, F.length("whole"))
        ),
    )
    return parts.withColumn("http_head", extract_header(F.col("block"))).select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        get_warc_field("WARC-Type").alias("record_type"),
        F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            get_warc_field("WARC-Truncated").isNotNull()
            | (F.length("block") < F.coalesce(content_length, F.lit(0)))
        ).alias("truncated"),
        F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.regexp_replace("http_head", r"^[^\r\n]*(\r\n)?", "").alias("header_lines"),
        extract_body("block", "http_head", F.length("block")).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not an http or https URL.

    Lowercases the host and sorts the query parameters. Strips the scheme, credentials, default port, "www.",
    trailing slashes, tracking parameters and fragment.
    """
    host, path, query = (F.regexp_extract(url, _URL, group) for group in (1, 2, 3))
    parameters = F.filter(
        F.split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER)
    )
    return F.concat(
        F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit("")),
        F.rtrim(path, F.lit("/")),
        F.rtrim(
            F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&")),
            F.lit("?"),
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed ``records``, with its ``outcome``:

    * ``validated``: the latest full response strictly before it has the same ETag (weak comparison) or, as a
      fallback, the same Last-Modified, and no conflicting payload digest. A matching digest alone also suffices.
    * ``unvalidated``: such a response exists, but the two have no validator in common.
    * ``mismatch``: a validator differs, so the page changed in a fetch that is missing from the archive.
    * ``no_original``: no such response exists, or the revisit has no valid URL or timestamp.

    The first two get the original's ``payload`` and the merged ``headers``; the first three get ``original_id``
    and ``original_at``. A full response has status 200 and is not truncated; timestamp ties are broken by the
    highest record id. Duplicate responses count once, while duplicate revisits each produce a row. Other columns
    are ignored. Records are read once and payloads shuffled once, and no URL's history has to fit into one task.
    """
    captures = records.select(
        *(
            "record_id",
            "url",
            "fetched_at",
            "payload_digest",
            "header_lines",
            "payload",
        ),
        canonical_url(F.col("url")).alias("canonical_url"),
        F.regexp_replace(
            _get_header_value(F.col("header_lines"), "ETag"), "^W/", ""
        ).alias("etag"),
        _get_header_value(F.col("header_lines"), "Last-Modified").alias(
            "last_modified"
        ),
        *alias_exprs(
            is_full="(record_type = 'response' AND status = 200 AND truncated IS NOT TRUE) IS TRUE",
            is_revisit="record_type = 'revisit' AND coalesce(endswith(profile, 'not-modified'), status = 304)",
            row_no="monotonically_increasing_id()",
        ),
    )
    captures = materialize(captures)
    classified = materialize(
        _classify_revisits(
            captures.filter("is_full OR is_revisit").drop("payload", "is_revisit")
        )
    )
    originals = captures.filter("is_full").selectExpr(
        "row_no AS usable", "header_lines AS stored_lines", "payload"
    )
    headers = _merge_headers(
        _parse_headers(F.col("stored_lines")), _parse_headers(F.col("header_lines"))
    )
    resolved = (
        classified.filter("usable IS NOT NULL")
        .join(originals, "usable")
        .withColumn("headers", headers)
    )
    return resolved.unionByName(
        classified.filter("usable IS NULL"), allowMissingColumns=True
    ).select(
        *(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "outcome",
            "original_id",
            "original_at",
        ),
        *("headers", "payload"),
    )


def _get_header_value(lines: Column, name: str) -> Column:
    """Return the value of the first header called ``name``, or null if it is missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract(lines, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)), F.lit("")
    )


def _classify_revisits(captures: DataFrame) -> DataFrame:
    """Classify revisits with an as-of join to full responses per URL. Revisits sort first on timestamp ties."""
    has_url_and_time = "canonical_url IS NOT NULL AND fetched_at IS NOT NULL"
    candidate = struct_expr(
        "fetched_at", "record_id", "etag", "last_modified", "payload_digest", "row_no"
    )
    latest_response = max_before(f"IF(is_full, {candidate}, NULL)")
    timeline = with_block_windows(
        captures.filter(has_url_and_time),
        ["canonical_url"],
        ["fetched_at", "is_full", "row_no"],
        original=latest_response,
    )
    revisits = timeline.unionByName(
        captures.filter(f"NOT ({has_url_and_time})"), allowMissingColumns=True
    ).filter("NOT is_full")
    same_version = (
        "coalesce(etag = original.etag, last_modified = original.last_modified)"
    )
    same_payload = "payload_digest = original.payload_digest"
    outcome = first_matching_label(
        no_original="original IS NULL",
        mismatch=f"NOT ({same_version} AND {same_payload})",
        validated=f"{same_version} OR {same_payload}",
        unvalidated="true",
    )
    return revisits.withColumn("outcome", F.expr(outcome)).select(
        *("record_id", "url", "canonical_url", "fetched_at", "header_lines", "outcome"),
        *alias_exprs(
            original_id="original.record_id",
            original_at="original.fetched_at",
            usable="IF(outcome IN ('validated', 'unvalidated'), original.row_no, NULL)",
        ),
    )


def _parse_headers(lines: Column) -> Column:
    """Parse header lines into an ordered array of (lowercase name, value) structs, joining folded lines."""
    unfolded = F.regexp_replace(F.coalesce(lines, F.lit("")), r"\r?\n[ \t]+", " ")

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"), F.trim(value).alias("value")
        )

    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"(?m)^[^\r\n:]+:[^\r\n]*"), 0), parse_line
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge headers, with each allowed new header replacing all stored headers of the same name."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda header: ~F.array_contains(excluded, header["name"])
            ),
        )

    def drop_hop_by_hop(
        headers: Column, extra_excluded: tuple[str, ...] = ()
    ) -> Column:
        options = F.array_join(
            F.filter(headers, lambda header: header["name"] == "connection").value, ","
        )
        return drop_headers(
            headers,
            F.concat(
                F.lit([*HOP_BY_HOP_HEADERS, *extra_excluded]),
                F.split(F.lower(options), r"\s*,\s*"),
            ),
        )

    allowed_updates = let(
        new_headers, lambda headers: drop_hop_by_hop(headers, PAYLOAD_HEADERS)
    )
    return let(
        allowed_updates,
        lambda updates: F.concat(
            drop_headers(let(stored_headers, drop_hop_by_hop), updates["name"]), updates
        ),
    )
