"""DuckDB SQL equivalents of the queries in :mod:`outfall.plans.traffic`."""

KEYS = """flow_date, flow_hour, source_ip, destination_ip, destination_port, protocol, vpc_id, instance_id,
network_interface_id"""

# Convert an IPv4 address to an integer, or null if the address is invalid.
_IP_TO_NUMBER = r"""
CASE WHEN regexp_full_match({0}, '(0|[1-9][0-9]?[0-9]?)(\.(0|[1-9][0-9]?[0-9]?)){{3}}')
      AND list_max(TRY_CAST(string_split({0}, '.') AS BIGINT[])) < 256
     THEN list_reduce(TRY_CAST(string_split({0}, '.') AS BIGINT[]), lambda high, low: high * 256 + low) END"""

# Classify an integer IPv4 address as private, public or unknown.
_ADDRESS_CLASS = """
CASE WHEN {0} IS NULL THEN 'unknown'
     WHEN {0} >> 24 = 10 OR {0} >> 20 = 172 * 16 + 1 OR {0} >> 16 = 192 * 256 + 168 THEN 'private'
     ELSE 'public' END"""

_DERIVED_COLUMNS = f"""
    {_IP_TO_NUMBER.format("srcaddr")} AS source_number, {_IP_TO_NUMBER.format("dstaddr")} AS destination_number,
    {_ADDRESS_CLASS.format("source_number")} AS source_class, {_ADDRESS_CLASS.format("destination_number")} AS destination_class,
    coalesce(action = 'ACCEPT' AND bytes > 0, false) AS accepted,
    accepted AND destination_class = 'public' AS is_egress,
    make_timestamp(start_epoch * 1000000) AS started, started::DATE AS flow_date, hour(started)::INTEGER AS flow_hour,
    date_trunc('hour', started) AS hour_start, srcaddr AS source_ip, dstaddr AS destination_ip,
    dstport AS destination_port, interface_id AS network_interface_id"""

CLASSIFIED_RECORDS = f"SELECT *, {_DERIVED_COLUMNS} FROM flow_logs"

EGRESS_RECORDS = f"SELECT * FROM ({CLASSIFIED_RECORDS}) WHERE is_egress"

SUMS = "sum(bytes)::BIGINT AS total_egress_bytes, sum(packets)::BIGINT AS total_egress_packets, count(*) AS flow_count"

HOURLY_EGRESS_FLOWS = f"SELECT {KEYS}, {SUMS} FROM ({EGRESS_RECORDS}) GROUP BY ALL"

FLOW_ADDRESS_CLASSES = f"""
SELECT flow_date, accepted, source_class, destination_class, count(*) AS record_count, sum(bytes)::BIGINT AS total_bytes
FROM ({CLASSIFIED_RECORDS}) GROUP BY ALL
"""

HOURLY_BYTES_TREND = f"SELECT hour_start, {SUMS} FROM ({EGRESS_RECORDS}) GROUP BY ALL"

TRAFFIC_PROFILE = f"""
WITH egress AS ({EGRESS_RECORDS}), views AS (
    SELECT 'source_ip' AS dimension, source_ip AS dimension_value, bytes, packets FROM egress
    UNION ALL SELECT 'destination_ip', destination_ip, bytes, packets FROM egress
    UNION ALL SELECT 'destination_port', destination_port::VARCHAR, bytes, packets FROM egress
)
SELECT dimension, dimension_value, {SUMS}, sum(bytes)::DOUBLE / (SELECT sum(bytes) FROM egress)::DOUBLE AS byte_share
FROM views GROUP BY dimension, dimension_value
"""

TOP_DESTINATIONS = f"""
SELECT (row_number() OVER (ORDER BY sum(bytes) DESC, destination_ip))::INTEGER AS place, destination_ip,
       sum(bytes)::BIGINT AS total_egress_bytes, count(*) AS flow_count, count(DISTINCT interface_id) AS interface_count
FROM ({EGRESS_RECORDS}) GROUP BY destination_ip QUALIFY place <= 10
"""

HEAVY_DESTINATIONS = f"""
SELECT flow_date, destination_ip, (sum(sum(bytes)) OVER (PARTITION BY flow_date))::BIGINT AS day_egress_bytes,
       sum(bytes)::BIGINT AS estimated_bytes
FROM ({EGRESS_RECORDS}) GROUP BY flow_date, destination_ip QUALIFY 100 * sum(bytes) >= day_egress_bytes
"""

SUSTAINED_TRANSFERS = f"""
WITH marked AS (
    SELECT *, greatest(start_epoch, end_epoch) AS last_second,
           start_epoch > 600 + max(greatest(start_epoch, end_epoch)) OVER (
               PARTITION BY interface_id, dstaddr ORDER BY start_epoch
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM ({EGRESS_RECORDS})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY interface_id, dstaddr ORDER BY start_epoch) AS transfer
    FROM marked
)
SELECT interface_id, destination_ip, make_timestamp(min(start_epoch) * 1000000) AS transfer_start,
       make_timestamp(max(last_second) * 1000000) AS transfer_end, sum(bytes)::BIGINT AS total_egress_bytes,
       count(*) AS flow_count
FROM numbered GROUP BY interface_id, destination_ip, transfer HAVING max(last_second) - min(start_epoch) >= 3600
"""

VPC_AWARE_EGRESS = f"""
WITH ranges AS (
    SELECT vpc_id, {_IP_TO_NUMBER.format("split_part(cidr, '/', 1)")} AS base,
           32 - split_part(cidr, '/', 2)::INTEGER AS host_bits,
           base >> host_bits << host_bits AS low, low + (1::BIGINT << host_bits) - 1 AS high
    FROM vpc_cidrs WHERE regexp_full_match(cidr, '[0-9.]+/([0-9]|[12][0-9]|3[0-2])')
), reached AS (
    SELECT *, CASE
        WHEN EXISTS (FROM ranges r WHERE r.vpc_id = f.vpc_id AND destination_number BETWEEN low AND high) THEN 'own_vpc'
        WHEN EXISTS (FROM ranges WHERE destination_number BETWEEN low AND high) THEN 'other_vpc'
        ELSE destination_class END AS reach
    FROM ({CLASSIFIED_RECORDS}) f WHERE accepted AND destination_number IS NOT NULL
)
SELECT flow_date, vpc_id, reach, sum(bytes)::BIGINT AS total_bytes, count(*) AS flow_count FROM reached GROUP BY ALL
"""

EGRESS_RELAY_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT srcaddr, source_number, CASE destination_class WHEN 'private' THEN dstaddr END AS relay
    FROM ({CLASSIFIED_RECORDS}) WHERE accepted AND source_class = 'private' AND destination_class <> 'unknown'
), reached (private_ip, hops, exit_number, exit_ip) USING KEY (private_ip) AS (
    SELECT srcaddr, 0, source_number, srcaddr FROM links WHERE relay IS NULL
    UNION ALL
    SELECT srcaddr, min(hops) + 1, min(exit_number), arg_min(exit_ip, exit_number)
    FROM links JOIN reached ON relay = private_ip
    WHERE srcaddr NOT IN (SELECT private_ip FROM recurring.reached) GROUP BY srcaddr
), addresses AS (SELECT srcaddr AS private_ip FROM links UNION SELECT relay FROM links WHERE relay IS NOT NULL)
SELECT private_ip, hops, exit_ip FROM addresses LEFT JOIN reached USING (private_ip)
"""

_FILE_LINES = r"""
SELECT object_key, lines, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
FROM (SELECT object_key, string_split_regex(body, '\r?\n') AS lines
      FROM raw_log_files WHERE starts_with(object_key, '{0}/'))"""

_FIELD = "nullif(fields[list_position(header, '{0}')], '-')"

FLOW_TEXT_INGEST = f"""
WITH split AS (
    SELECT object_key, line_no, string_split(lines[1], ' ') AS header, string_split(line, ' ') AS fields,
           [{_FIELD.format("start")}, {_FIELD.format("bytes")}, {_FIELD.format("packets")}] AS longs,
           [{_FIELD.format("dstport")}, {_FIELD.format("protocol")}] AS ints
    FROM ({_FILE_LINES.format("vpc_flow_logs")}) WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT object_key, line_no, header, fields AS all_fields, CASE
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN list_bool_or([NOT regexp_full_match(x, '[0-9]+') FOR x IN list_concat(longs, ints)])
          OR list_count(TRY_CAST(longs AS BIGINT[])) < list_count(longs)
          OR list_count(TRY_CAST(ints AS INTEGER[])) < list_count(ints) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM split
)
SELECT object_key, line_no, status, {_FIELD.format("start")}::BIGINT AS start_epoch,
       {_FIELD.format("interface-id")} AS interface_id, {_FIELD.format("srcaddr")} AS srcaddr,
       {_FIELD.format("dstaddr")} AS dstaddr, {_FIELD.format("dstport")}::INTEGER AS dstport,
       {_FIELD.format("protocol")}::INTEGER AS protocol, {_FIELD.format("bytes")}::BIGINT AS bytes,
       {_FIELD.format("packets")}::BIGINT AS packets, {_FIELD.format("action")} AS action,
       {_FIELD.format("vpc-id")} AS vpc_id, {_FIELD.format("instance-id")} AS instance_id
FROM (SELECT *, CASE status WHEN 'ok' THEN all_fields END AS fields FROM judged)
"""

HOURLY_FLOWS_ALL_SOURCES = f"""
WITH records AS (FROM flow_logs UNION ALL BY NAME FROM ({FLOW_TEXT_INGEST}) WHERE status = 'ok')
SELECT {KEYS}, {SUMS}, count(object_key) AS text_flow_count
FROM (SELECT *, {_DERIVED_COLUMNS} FROM records) WHERE is_egress GROUP BY ALL
"""

RAW_LOG_CATALOG = f"""
SELECT regexp_replace(object_key, '/[^/]*$', '') AS folder,
       try_strptime(regexp_extract(folder, '/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$'), '/%Y/%m/%d')::DATE AS folder_date,
       count(DISTINCT object_key) AS file_count, count(*) FILTER (line_no > 1 AND line <> '') AS record_count,
       count(DISTINCT nullif(lines[1], ''))::INTEGER AS layout_count,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(
           flatten(list(DISTINCT string_split(lines[1], ' '))), lambda name: name <> ''))), ','), '') AS field_names
FROM ({_FILE_LINES.format("vpc_flow_logs")}) GROUP BY folder
"""

_REQUEST_PATTERN = "^" + r'(\[[^\]]*\]|"[^"]*"|[^\[" ][^ ]*) ' * 12

BUCKET_ACCESS_EGRESS = f"""
WITH requests AS (
    SELECT regexp_extract(line, '{_REQUEST_PATTERN}', ['owner', 'bucket', 'time', 'client', 'requester', 'id',
                          'operation', 'key', 'request', 'status', 'error', 'sent']) AS r
    FROM ({_FILE_LINES.format("s3_access_logs")})
), typed AS (
    SELECT r, try_strptime(r.time, '[%d/%b/%Y:%H:%M:%S +0000]') AS requested, {_IP_TO_NUMBER.format("r.client")} AS number,
           coalesce(TRY_CAST(r.sent AS BIGINT), 0) AS sent
    FROM requests WHERE regexp_full_match(r.sent, '-|[0-9]{{1,18}}')
)
SELECT requested::DATE AS request_date, r.bucket AS bucket_name, {_ADDRESS_CLASS.format("number")} AS client_class,
       count(*) AS request_count, sum(sent)::BIGINT AS bytes_sent,
       sum(CASE r.requester WHEN '-' THEN sent ELSE 0 END)::BIGINT AS anonymous_bytes
FROM typed WHERE strftime(requested, '[%d/%b/%Y:%H:%M:%S +0000]') = r.time GROUP BY ALL
"""

CDN_CACHE_MISSES = f"""
WITH requests AS (
    SELECT regexp_extract_all(list_filter(lines, lambda x: starts_with(x, '#Fields: '))[1], '[^ ]+')[2:] AS header,
           string_split(line, chr(9)) AS fields,
           fields[list_position(header, 'cs(Host)')] AS host, fields[list_position(header, 'cs-uri-stem')] AS uri_path,
           fields[list_position(header, 'sc-bytes')] AS size,
           fields[list_position(header, 'x-edge-result-type')] = 'Miss' AS missed
    FROM ({_FILE_LINES.format("cloudfront_access_logs")}) WHERE NOT starts_with(line, '#')
)
SELECT host, uri_path, count(*) AS request_count, sum(size::BIGINT)::BIGINT AS total_bytes,
       count(*) FILTER (missed) AS miss_count, coalesce(sum(size::BIGINT) FILTER (missed), 0)::BIGINT AS miss_bytes,
       miss_count / request_count AS miss_rate
FROM requests
WHERE len(fields) = len(header) AND host IS NOT NULL AND uri_path IS NOT NULL AND missed IS NOT NULL
  AND regexp_full_match(size, '[0-9]{{1,18}}')
GROUP BY host, uri_path
"""

ACCESS_LINES = f"""
WITH bucket AS (
    SELECT *, regexp_extract(line, '{_REQUEST_PATTERN}', ['owner', 'bucket', 'time', 'client', 'requester', 'id',
                             'operation', 'key', 'request', 'status', 'error', 'sent']) AS r,
           try_strptime(r['time'], '[%d/%b/%Y:%H:%M:%S +0000]') AS requested
    FROM ({_FILE_LINES.format("s3_access_logs")}) WHERE line <> ''
), cdn AS (
    SELECT *, regexp_extract_all(list_filter(lines, lambda x: starts_with(x, '#Fields: '))[1], '[^ ]+')[2:] AS header,
           string_split(line, chr(9)) AS fields
    FROM ({_FILE_LINES.format("cloudfront_access_logs")}) WHERE line <> '' AND NOT starts_with(line, '#')
), texts AS (
    SELECT object_key, line_no, line, 'bucket' AS log_kind, requested, r.bucket AS target, r.client, r.key, r.status,
           r.sent, r.requester, NULL::VARCHAR AS result,
           strftime(requested, '[%d/%b/%Y:%H:%M:%S +0000]') = r.time
               AND regexp_full_match(r.sent, '-|[0-9]{{1,18}}') AS ok
    FROM bucket
    UNION ALL
    SELECT object_key, line_no, line, 'cdn',
           CASE WHEN TRY_CAST(f[1] || ' ' || f[2] AS TIMESTAMP_S)::VARCHAR = f[1] || ' ' || f[2]
                THEN TRY_CAST(f[1] || ' ' || f[2] AS TIMESTAMP) END,
           f[3], f[4], f[5], f[6], f[7], NULL, f[8],
           len(fields) = len(header) AND (f[3] || f[5] || f[8]) IS NOT NULL AND regexp_full_match(f[7], '[0-9]{{1,18}}')
    FROM (SELECT *, [fields[list_position(header, name)] FOR name IN ['date', 'time', 'cs(Host)', 'c-ip', 'cs-uri-stem',
                     'sc-status', 'sc-bytes', 'x-edge-result-type']] AS f FROM cdn)
)
SELECT object_key, line_no, log_kind, if(ok, 'ok', 'malformed') AS status, if(ok, requested, NULL) AS request_time,
       if(ok, texts.target, NULL) AS target, if(ok, nullif(client, '-'), NULL) AS client_ip, if(ok, key, NULL) AS path,
       if(ok AND regexp_full_match(texts.status, '[0-9]{{3}}'), TRY_CAST(texts.status AS INTEGER), NULL) AS http_status,
       if(ok, coalesce(TRY_CAST(sent AS BIGINT), 0), NULL) AS bytes_sent,
       if(ok, nullif(texts.requester, '-'), NULL) AS requester, if(ok, result, NULL) AS cache_result, line
FROM texts
"""

ACCESS_LOG_INGEST = f"SELECT * EXCLUDE (line) FROM ({ACCESS_LINES})"

INTERFACE_HOURS = f"""
SELECT network_interface_id, hour_start, sum(bytes)::BIGINT AS total_egress_bytes,
       coalesce(sum(packets), 0)::BIGINT AS total_egress_packets, count(*) AS flow_count,
       count(DISTINCT destination_ip) AS destination_count
FROM ({EGRESS_RECORDS}) GROUP BY ALL
"""
