"""Parsers for text logs: VPC flow logs, bucket access logs and CDN access logs.

``files_df`` has one row per file, with ``object_key``, ``delivered_at`` and ``body``. Headers are parsed
once per file, before the lines are exploded, so raw text is never joined or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.functions.addresses import address_class
from outfall.functions.text import null_if_empty
from outfall.functions.times import TIME_PATTERN, YEAR_PATTERN, utc_date
from outfall.sources.schemas import FLOW_LOGS

# Object key prefix of each log type in the landing zone.
FLOW_PREFIX = "vpc_flow_logs/"
BUCKET_PREFIX = "s3_access_logs/"
CDN_PREFIX = "cloudfront_access_logs/"

FLOW_FIELDS = {
    name: data_type
    for name, data_type in FLOW_LOGS.columns.items()
    if name != "delivered_at"
}

# A line is rejected if any of these fails to parse. Other invalid numbers do not justify dropping the record.
_REQUIRED_NUMERIC_FIELDS = ("start_epoch", "dstport", "protocol", "bytes", "packets")

_FILE_COLUMNS = ("object_key", "delivered_at")
_NULL_MARKER = "-"
_BYTE_COUNT_PATTERN = r"\A\d{1,18}\z"

REQUEST_COLUMNS = {
    "request_time": "timestamp",
    "target": "string",
    "client_ip": "string",
    "path": "string",
    "http_status": "int",
    "bytes_sent": "bigint",
    "requester": "string",
    "cache_result": "string",
}

# Matches one bucket access log field and its trailing space: [bracketed], "quoted" or an unquoted token.
_BUCKET_FIELD_PATTERN = r'\G(\[[^\]]*\]|"[^"]*"|[^ \["][^ ]*) '
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_BUCKET_TIME_PATTERN = (
    rf"\A\[\d\d/(?:{'|'.join(_MONTHS)})/{YEAR_PATTERN}:{TIME_PATTERN} \+0000\]\z"
)

_CDN_HEADER_PREFIX = "#Fields: "
_CDN_FIELDS = (
    "date",
    "time",
    "cs(Host)",
    "c-ip",
    "cs-uri-stem",
    "sc-status",
    "sc-bytes",
    "x-edge-result-type",
)
_CDN_TIME_PATTERN = rf"\A{YEAR_PATTERN}-\d\d-\d\dT{TIME_PATTERN}Z\z"


def _split_lines(files_df: DataFrame, prefix: str) -> DataFrame:
    matching_df = files_df.filter(F.col("object_key").startswith(prefix))
    return matching_df.withColumn(
        "lines", F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    )


def _position(header_names: Column, name: Column | str) -> Column:
    """Return the 0-based index of a field's first occurrence in a header, or -1 if absent (``get`` then yields null)."""
    return F.array_position(header_names, name).cast("int") - 1


def parent_folder(object_key: Column) -> Column:
    """Return the part of an object key before its last ``/``."""
    return F.regexp_replace(object_key, r"/[^/]*\z", "")


def folder_date(folder: Column) -> Column:
    """Parse a folder's ``/yyyy/MM/dd`` suffix as a date. Return null if it is missing or invalid."""
    return F.translate(
        F.regexp_extract(folder, rf"/({YEAR_PATTERN}/\d\d/\d\d)\z", 1), "/", "-"
    ).try_cast("date")


def parse_flow_lines(files_df: DataFrame, prefix: str = FLOW_PREFIX) -> DataFrame:
    """Parse each non-empty line after a file's header into a row with ``line_no``, ``line`` and ``status``.

    The status is ``ok``, ``field_count`` or ``bad_number``. Flow record columns are populated only for ``ok``
    lines; ``-`` values and fields missing from the header are null.
    """
    field_names = list(FLOW_FIELDS)
    header_names = F.lit(
        [FLOW_LOGS.aliases.get(name, name.replace("_", "-")) for name in field_names]
    )
    positions = F.transform(header_names, lambda name: _position(F.col("header"), name))
    ordered_values = F.transform(
        "positions",
        lambda position: F.nullif(F.get("fields", position), F.lit(_NULL_MARKER)),
    )

    def is_invalid_number(name: str) -> Column:
        raw_value = F.col("texts")[field_names.index(name)]
        return raw_value.isNotNull() & (
            ~raw_value.rlike(r"\A\d+\z")
            | raw_value.try_cast(FLOW_FIELDS[name]).isNull()
        )

    has_bad_number = F.greatest(*map(is_invalid_number, _REQUIRED_NUMERIC_FIELDS))
    status = (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )
    parse_result = F.struct(
        "status", F.when(F.col("status") == "ok", F.col("texts")).alias("texts")
    )
    return (
        _split_lines(files_df, prefix)
        .withColumn("header", F.split(F.col("lines")[0], " "))
        .withColumns({"width": F.size("header"), "positions": positions})
        .select(
            *_FILE_COLUMNS,
            "width",
            "positions",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .filter("index > 0 AND line != ''")
        .withColumn("fields", F.split("line", " "))
        .withColumn("texts", ordered_values)
        .withColumn("status", status)
        # The generator blocks predicate pushdown, which would duplicate the parsing in each downstream filter condition.
        .select(
            *_FILE_COLUMNS,
            (F.col("index") + 1).alias("line_no"),
            "line",
            F.inline(F.array(parse_result)),
        )
        .withColumns(
            {
                name: F.col("texts")[index].try_cast(FLOW_FIELDS[name])
                for index, name in enumerate(field_names)
            }
        )
        .drop("texts")
    )


def parse_flow_records(files_df: DataFrame, prefix: str = FLOW_PREFIX) -> DataFrame:
    """Return only the valid records from :func:`parse_flow_lines`."""
    return (
        parse_flow_lines(files_df, prefix)
        .filter("status = 'ok'")
        .drop("status", "line")
    )


def catalog_folders(files_df: DataFrame, prefix: str = FLOW_PREFIX) -> DataFrame:
    """Summarize each folder with its date, its file, record and header layout counts, and its merged field names."""
    header = F.col("lines")[0]
    record_count = F.size(F.array_remove("lines", "")) - (header != "").cast("int")
    layouts_df = (
        _split_lines(files_df, prefix)
        .groupBy(
            parent_folder(F.col("object_key")).alias("folder"),
            null_if_empty(header).alias("header"),
        )
        .agg(F.count("*").alias("files"), F.sum(record_count).alias("records"))
    )
    # Each layout explodes to one row per field name, so count only its first row to avoid double counting.
    fields_df = layouts_df.select(
        "*",
        F.posexplode(F.split(F.ifnull("header", F.lit("")), " ")).alias(
            "index", "name"
        ),
    )
    is_first_field = F.col("index") == 0
    return fields_df.groupBy("folder").agg(
        folder_date(F.col("folder")).alias("folder_date"),
        F.sum(F.when(is_first_field, F.col("files"))).alias("file_count"),
        F.sum(F.when(is_first_field, F.col("records"))).alias("record_count"),
        F.count(F.when(is_first_field, F.col("header")))
        .cast("int")
        .alias("layout_count"),
        F.array_join(
            F.sort_array(F.collect_set(null_if_empty(F.col("name")))), ","
        ).alias("field_names"),
    )


def _cast_request_columns(
    lines_df: DataFrame, log_kind: str, is_valid: Column
) -> DataFrame:
    """Cast the raw request columns of ``lines_df`` to their schema types, setting them to null for malformed lines."""
    http_status = F.col("http_status")
    bytes_sent = F.col("bytes_sent")
    columns = {
        name: F.col(name) if name in lines_df.columns else F.lit(None)
        for name in REQUEST_COLUMNS
    }
    columns |= {
        name: F.nullif(columns[name], F.lit(_NULL_MARKER))
        for name in ("client_ip", "requester")
    }
    columns |= {
        "http_status": F.when(http_status.rlike(r"\A\d{3}\z"), http_status),
        "bytes_sent": F.translate(bytes_sent, _NULL_MARKER, "0"),
    }
    request = F.struct(
        *(
            columns[name].try_cast(data_type).alias(name)
            for name, data_type in REQUEST_COLUMNS.items()
        )
    )
    # As in parse_flow_lines, the generator prevents downstream filters from repeating the parsing.
    parsed_df = lines_df.select(
        "object_key",
        "index",
        "line",
        F.explode(F.array(F.when(is_valid, request))).alias("request"),
    )
    return parsed_df.select(
        "object_key",
        (F.col("index") + 1).alias("line_no"),
        F.lit(log_kind).alias("log_kind"),
        F.nvl2("request", F.lit("ok"), F.lit("malformed")).alias("status"),
        "request.*",
        "line",
    )


def parse_bucket_lines(files_df: DataFrame, prefix: str = BUCKET_PREFIX) -> DataFrame:
    """Parse each non-empty bucket access log ``line`` into a request with ``status`` ok or malformed."""
    positions = {
        "target": 1,
        "time": 2,
        "client_ip": 3,
        "requester": 4,
        "path": 7,
        "http_status": 9,
        "bytes_sent": 11,
    }
    raw_time = F.col("time")
    bytes_sent = F.col("bytes_sent")
    month = F.array_position(F.lit(list(_MONTHS)), F.substring(raw_time, 5, 3)).cast(
        "string"
    )
    date = F.concat_ws(
        "-", F.substring(raw_time, 9, 4), month, F.substring(raw_time, 2, 2)
    )
    timestamp = F.concat(
        date, F.lit("T"), F.substring(raw_time, 14, 8), F.lit("Z")
    ).try_cast("timestamp")
    lines_df = (
        _split_lines(files_df, prefix)
        .select("object_key", F.posexplode_outer("lines").alias("index", "line"))
        .filter("line != ''")
        .withColumn(
            "fields", F.regexp_extract_all("line", F.lit(_BUCKET_FIELD_PATTERN))
        )
        .withColumns(
            {name: F.get("fields", position) for name, position in positions.items()}
        )
        .withColumn(
            "request_time", F.when(raw_time.rlike(_BUCKET_TIME_PATTERN), timestamp)
        )
    )
    return _cast_request_columns(
        lines_df,
        "bucket",
        F.col("request_time").isNotNull()
        & ((bytes_sent == _NULL_MARKER) | bytes_sent.rlike(_BYTE_COUNT_PATTERN)),
    )


def parse_cdn_lines(files_df: DataFrame, prefix: str = CDN_PREFIX) -> DataFrame:
    """Parse each non-empty, non-comment CDN access log ``line`` into a request with ``status`` ok or malformed."""

    def get_field(name: str) -> Column:
        return F.get("fields", F.col("positions")[_CDN_FIELDS.index(name)])

    header = F.get(
        F.filter("lines", lambda line: line.startswith(_CDN_HEADER_PREFIX)), 0
    )
    header_names = F.array_remove(
        F.split(F.substr(header, F.lit(len(_CDN_HEADER_PREFIX) + 1)), " "), ""
    )
    raw_time = F.concat(get_field("date"), F.lit("T"), get_field("time"), F.lit("Z"))
    request_cols = (
        "target",
        "client_ip",
        "path",
        "http_status",
        "bytes_sent",
        "cache_result",
    )
    lines_df = (
        _split_lines(files_df, prefix)
        .withColumn("names", header_names)
        .withColumns(
            {
                "width": F.array_size("names"),
                "positions": F.array(
                    *(_position(F.col("names"), name) for name in _CDN_FIELDS)
                ),
            }
        )
        .select(
            "object_key",
            "width",
            "positions",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .filter("line != '' AND NOT startswith(line, '#')")
        .withColumn("fields", F.split("line", "\t"))
        .withColumns(
            dict(zip(request_cols, map(get_field, _CDN_FIELDS[2:]), strict=True))
        )
        .withColumn(
            "request_time",
            F.when(raw_time.rlike(_CDN_TIME_PATTERN), raw_time.try_cast("timestamp")),
        )
    )
    is_complete = F.expr(
        "array_size(fields) = width AND concat(target, path, cache_result) IS NOT NULL"
    )
    return _cast_request_columns(
        lines_df, "cdn", is_complete & F.col("bytes_sent").rlike(_BYTE_COUNT_PATTERN)
    )


def parse_bucket_requests(
    files_df: DataFrame, prefix: str = BUCKET_PREFIX
) -> DataFrame:
    """Return only the valid requests from :func:`parse_bucket_lines`."""
    return parse_bucket_lines(files_df, prefix).filter("status = 'ok'")


def parse_cdn_requests(files_df: DataFrame, prefix: str = CDN_PREFIX) -> DataFrame:
    """Return only the valid requests from :func:`parse_cdn_lines`."""
    return parse_cdn_lines(files_df, prefix).filter("status = 'ok'")


def bucket_egress(requests_df: DataFrame) -> DataFrame:
    """Aggregate request count, bytes sent and bytes sent to anonymous callers by date, bucket and client class."""
    anonymous_bytes = F.when(
        F.col("requester").isNull(), F.col("bytes_sent")
    ).otherwise(0)
    grouped = requests_df.filter("log_kind = 'bucket'").groupBy(
        utc_date(F.col("request_time")).alias("request_date"),
        F.col("target").alias("bucket_name"),
        address_class(F.col("client_ip")).alias("client_class"),
    )
    return grouped.agg(
        F.count("*").alias("request_count"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum(anonymous_bytes).alias("anonymous_bytes"),
    )


def cache_misses(requests_df: DataFrame) -> DataFrame:
    """Aggregate CDN requests and bytes by host and path, including the cache miss count, bytes and rate."""
    is_miss = F.col("cache_result") == "Miss"
    return (
        requests_df.filter("log_kind = 'cdn'")
        .groupBy(F.col("target").alias("host"), F.col("path").alias("uri_path"))
        .agg(
            F.count("*").alias("request_count"),
            F.sum("bytes_sent").alias("total_bytes"),
            F.count_if(is_miss).alias("miss_count"),
            F.sum(F.when(is_miss, F.col("bytes_sent")).otherwise(0)).alias(
                "miss_bytes"
            ),
        )
        .withColumn("miss_rate", F.col("miss_count") / F.col("request_count"))
    )
