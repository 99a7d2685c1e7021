"""DuckDB SQL equivalents of the queries in :mod:`outfall.plans.response`."""

from outfall.plans.costs_sql import COST_OUTLIERS, EGRESS_LINES, KEYS, TYPED_LINES
from outfall.plans.traffic_sql import ACCESS_LINES, EGRESS_RECORDS

# Convert to naive UTC timestamps so the queries below do not depend on the connection's time zone.
EVENTS = """
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       nullif(split_part(resource_id, '/', -1), '') AS name
FROM workflow_events
"""
CONFIG_CHANGES = "SELECT * REPLACE (make_timestamp(epoch_us(capture_time)) AS capture_time) FROM config_history"
API_CALLS = """
SELECT DISTINCT audit_id, resource_name, make_timestamp(epoch_us(event_time)) AS call_time, event_name, username
FROM audit_events
"""

RECENT_CONFIG_CHANGES = f"""
WITH events AS ({EVENTS}), found AS (
    SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY capture_time DESC, change_id DESC))::INTEGER
               AS recency, change_id, capture_time, change_type, status
    FROM events JOIN ({CONFIG_CHANGES}) USING (resource_id)
    WHERE resource_id <> '' AND capture_time <= event_time QUALIFY recency <= 5
)
SELECT * FROM (SELECT event_id FROM events) LEFT JOIN found USING (event_id)
"""

RECENT_AUDIT_EVENTS = f"""
WITH events AS ({EVENTS}), found AS (
    SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY call_time DESC, audit_id DESC))::INTEGER
               AS recency, audit_id, call_time, event_name, username
    FROM events JOIN ({API_CALLS}) ON name = resource_name
    WHERE call_time BETWEEN event_time - INTERVAL 24 HOURS AND event_time QUALIFY recency <= 5
)
SELECT * FROM (SELECT event_id FROM events) LEFT JOIN found USING (event_id)
"""

EXACT_COST_CONTEXT = f"""
WITH wanted AS (
    SELECT DISTINCT event_id, account_id, event_time::DATE - unnest([0, 1, 2]) AS cost_date FROM ({EVENTS})
), totals AS (
    SELECT account_id, usage_date AS cost_date, sum(blended) AS total FROM ({TYPED_LINES}) GROUP BY ALL
)
SELECT event_id, cost_date, total FROM wanted LEFT JOIN totals USING (account_id, cost_date)
"""

COST_CONTEXT = f"SELECT event_id, cost_date, total::DOUBLE AS total_cost_usd FROM ({EXACT_COST_CONTEXT})"

FLOW_CONTEXT = f"""
WITH events AS ({EVENTS}), found AS (
    SELECT event_id, (row_number() OVER (
               PARTITION BY event_id ORDER BY bytes DESC, start_epoch, interface_id, dstaddr, dstport NULLS LAST
           ))::INTEGER AS place, start_epoch, interface_id, dstaddr, dstport, bytes
    FROM events JOIN ({EGRESS_RECORDS}) ON name = instance_id
    WHERE name <> '-' AND started BETWEEN event_time - INTERVAL 1 HOUR AND event_time + INTERVAL 1 HOUR
    QUALIFY place <= 5
)
SELECT * FROM (SELECT event_id FROM events) LEFT JOIN found USING (event_id)
"""

ANOMALY_LOG_SNIPPETS = f"""
WITH events AS ({EVENTS}), snippets AS (
    SELECT event_id, 1 AS section, place, concat_ws(' ', 'Flow:', start_epoch, coalesce(interface_id, 'N/A'), dstaddr,
                                                    coalesce(dstport::VARCHAR, 'N/A'), bytes) AS text
    FROM ({FLOW_CONTEXT}) WHERE place IS NOT NULL
    UNION ALL
    SELECT event_id, 2, row_number() OVER (
               PARTITION BY event_id ORDER BY bytes_sent DESC, request_time, object_key, line_no
           ) AS place, 'Request: ' || line
    FROM events JOIN ({ACCESS_LINES}) ON target = regexp_replace(resource_id, '(?s).*:::', '')
    WHERE log_kind = 'bucket' AND request_time BETWEEN event_time - INTERVAL 1 HOUR AND event_time + INTERVAL 1 HOUR
    QUALIFY place <= 5
)
SELECT event_id, (count(*) FILTER (section = 1))::INTEGER AS flow_count,
       (count(*) FILTER (section = 2))::INTEGER AS request_count,
       coalesce('--- Raw Log Snippets ---' || chr(10) || string_agg(text || chr(10), '' ORDER BY section, place), '')
           AS snippet_text
FROM events LEFT JOIN snippets USING (event_id) GROUP BY event_id
"""

ANOMALY_CONTEXT_TEXT = f"""
WITH changes AS (
    SELECT event_id, e'--- AWS Config Recent Changes ---\\n' || string_agg(printf(
               e'Timestamp: %s, ChangeType: %s, Status: %s\\n', strftime(capture_time, '%Y-%m-%d %H:%M:%S'),
               coalesce(change_type, 'N/A'), coalesce(status, 'N/A')), '' ORDER BY recency) AS text
    FROM ({RECENT_CONFIG_CHANGES}) WHERE recency IS NOT NULL GROUP BY event_id
), calls AS (
    SELECT event_id, e'--- AWS CloudTrail Recent Events ---\\n' || string_agg(printf(
               e'EventTime: %s, EventName: %s, User: %s\\n', strftime(call_time, '%Y-%m-%d %H:%M:%S'),
               coalesce(event_name, 'N/A'), coalesce(username, 'N/A')), '' ORDER BY recency) AS text
    FROM ({RECENT_AUDIT_EVENTS}) WHERE recency IS NOT NULL GROUP BY event_id
), costs AS (
    SELECT event_id, e'--- AWS Cost Explorer Snapshot ---\\n' || string_agg(printf(
               e'Date: %s, Total Cost: %s USD\\n', cost_date::VARCHAR, round(total, 2)::VARCHAR),
               '' ORDER BY cost_date) AS text
    FROM ({EXACT_COST_CONTEXT}) WHERE total IS NOT NULL GROUP BY event_id
)
SELECT event_id, concat_ws(chr(10), changes.text, calls.text, costs.text) AS context_text
FROM ({EVENTS}) LEFT JOIN changes USING (event_id) LEFT JOIN calls USING (event_id) LEFT JOIN costs USING (event_id)
"""

# Event fields formatted as strings for prompts and alerts.
EVENT_TEXTS = f"""
SELECT event_id, anomaly_type, coalesce(anomaly_type, 'N/A') AS type_text,
       coalesce(resource_id, 'N/A') AS resource_text, coalesce(details, '{{}}') AS details_text,
       coalesce(TRY_CAST(cost_impact::VARCHAR AS DECIMAL(38, 2))::VARCHAR, 'N/A') AS cost_text
FROM ({EVENTS})
"""

ANALYSIS_PROMPTS = f"""
SELECT event_id,
       concat_ws(chr(10), 'Explain this egress anomaly.', 'Type: ' || type_text, 'Resource: ' || resource_text,
                 'Cost: $' || cost_text, 'Details: ' || details_text, context_text) AS prompt
FROM ({EVENT_TEXTS}) JOIN ({ANOMALY_CONTEXT_TEXT}) USING (event_id) WHERE anomaly_type = 'High_Data_Transfer_EC2'
"""

OUTLIER_CHANGE_EVIDENCE = f"""
WITH changes AS (FROM ({CONFIG_CHANGES}) WHERE resource_id <> ''), calls AS (FROM ({API_CALLS}) WHERE resource_name <> '')
SELECT * EXCLUDE (latest), latest.change_id AS last_change_id, latest.capture_time AS last_change_time FROM (
    SELECT {KEYS}, daily_egress_cost_usd,
           (SELECT count(*) FROM changes c WHERE c.resource_id = o.resource_id AND capture_time::DATE = usage_date)
               AS changes_that_day,
           (SELECT count(*) FROM calls
            WHERE resource_name = split_part(o.resource_id, '/', -1) AND call_time::DATE = usage_date)
               AS calls_that_day,
           (SELECT max(struct_pack(capture_time, change_id)) FROM changes c
            WHERE c.resource_id = o.resource_id AND capture_time::DATE <= usage_date) AS latest
    FROM ({COST_OUTLIERS}) o WHERE side = 'high' AND usage_date IS NOT NULL
)
"""

GROUP_RULES = """
SELECT *, coalesce(list_contains(rule.cidrs, '0.0.0.0/0'), false) AS is_open FROM (
    SELECT group_id, vpc_id, unnest(permissions) AS rule,
           (generate_subscripts(permissions, 1) - 1)::INTEGER AS rule_index
    FROM security_groups
) WHERE rule IS NOT NULL
"""

OPEN_INGRESS_RULES = f"""
SELECT group_id, rule_index, vpc_id, rule.protocol, rule.from_port, rule.to_port,
       len(list_filter(rule.cidrs, lambda cidr: cidr <> '0.0.0.0/0'))::INTEGER AS other_ranges
FROM ({GROUP_RULES}) WHERE is_open
"""

# Derive the target, status and alert subject for each row of a relation named `requests`.
_EVALUATED_REQUESTS = f"""
SELECT *, CASE WHEN NOT is_complete THEN 'bad_request' WHEN action = 'remediate_s3_public_access' THEN 'planned'
               WHEN action <> 'remediate_security_group' THEN 'skipped' WHEN open_rules IS NULL THEN 'failed'
               WHEN open_rules > 0 THEN 'planned' ELSE 'no_action' END AS status,
       CASE status WHEN 'bad_request' THEN NULL WHEN 'failed' THEN 'CRITICAL: Egress Remediation Failed'
                   ELSE 'Egress Remediation Status: ' || upper(status) END
           || ' for ' || action || ' on ' || resource_id AS subject
FROM (
    SELECT *, coalesce(action <> '' AND resource_id <> '', false) AS is_complete,
           CASE WHEN NOT is_complete THEN NULL
                WHEN action = 'remediate_s3_public_access' THEN regexp_replace(resource_id, '(?s)^.*:::', '')
                WHEN action = 'remediate_security_group' THEN split_part(resource_id, '/', -1) END AS target
    FROM requests
) LEFT JOIN (
    SELECT group_id, count(rule_index)::INTEGER AS open_rules
    FROM security_groups LEFT JOIN ({OPEN_INGRESS_RULES}) USING (group_id) GROUP BY group_id
) ON action = 'remediate_security_group' AND target = group_id"""

REMEDIATION_PLAN = f"""
WITH requests AS (SELECT DISTINCT * FROM remediation_requests)
SELECT request_id, status, target, open_rules, subject, CASE
    WHEN status = 'bad_request' THEN 'The request names no action or no resource.'
    WHEN status = 'skipped' THEN printf('There is no fix called ''%s'', so %s is left alone.', action, resource_id)
    WHEN status = 'failed' THEN printf('Security group %s (%s) is not in the inventory.', target, resource_id)
    WHEN status = 'no_action' THEN printf('Security group %s (%s) is not open to the internet.', target, resource_id)
    WHEN open_rules > 0 THEN printf('Close %d open rule(s) of group %s (%s).', open_rules, target, resource_id)
    ELSE printf('Block all public access to bucket %s (%s).', target, resource_id) END AS message
FROM ({_EVALUATED_REQUESTS})
"""

REMEDIATION_COST_FOLLOWUP = f"""
WITH lines AS ({EGRESS_LINES}), fixes AS (
    SELECT action, target, make_timestamp(epoch_us(requested_at))::DATE AS request_date,
           count(DISTINCT request_id) AS request_count
    FROM ({REMEDIATION_PLAN}) JOIN remediation_requests USING (request_id) WHERE status = 'planned' GROUP BY ALL
), covered AS (
    SELECT 'remediate_security_group' AS action, unnest(group_ids) AS target, resource_id FROM network_interfaces
    UNION SELECT 'remediate_s3_public_access', regexp_replace(resource_id, '(?s).*:::', ''), resource_id FROM lines
)
SELECT action, target, request_date, request_count,
       coalesce(sum(cost) FILTER (request_date - usage_date BETWEEN 1 AND 7), 0)::DOUBLE AS before_usd,
       coalesce(sum(cost) FILTER (usage_date - request_date BETWEEN 1 AND 7), 0)::DOUBLE AS after_usd,
       after_usd - before_usd AS change_usd,
       coalesce(request_date - 7 >= (SELECT min(usage_date) FROM lines)
                AND request_date + 7 <= (SELECT max(usage_date) FROM lines), false) AS is_complete
FROM fixes LEFT JOIN (FROM covered JOIN lines USING (resource_id) WHERE resource_id <> '') USING (action, target)
GROUP BY action, target, request_date, request_count
"""

TRIAGE_WORKFLOW = f"""
WITH requests AS (
    SELECT *, CASE anomaly_type WHEN 'S3_Public_Access' THEN 'remediate_s3_public_access'
                  WHEN 'OverlyPermissive_SecurityGroup' THEN 'remediate_security_group'
                  WHEN 'High_Data_Transfer_EC2' THEN 'analyze' ELSE 'manual_review' END AS action
    FROM ({EVENTS})
)
SELECT event_id, anomaly_type, resource_id, action AS route,
       CASE action WHEN 'analyze' THEN 'analysis_requested' WHEN 'manual_review' THEN 'notified' ELSE status END
           AS outcome,
       CASE action
           WHEN 'analyze' THEN printf('Egress Anomaly Detected: %s on %s', anomaly_type, ifnull(resource_id, 'N/A'))
           WHEN 'manual_review' THEN 'Egress Anomaly: Manual Review Required' ELSE subject END AS subject
FROM ({_EVALUATED_REQUESTS})
"""

PUBLIC_ACCESS_BLOCK_PLAN = f"""
SELECT regexp_replace(resource_id, '(?s)^.*:::', '') AS bucket_name, true AS block_public_acls,
       true AS ignore_public_acls, true AS block_public_policy, true AS restrict_public_buckets,
       count(*) AS event_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({EVENTS}) WHERE anomaly_type = 'S3_Public_Access' AND resource_id <> '' GROUP BY bucket_name
"""

SECURITY_GROUPS_AFTER_REVOCATION = f"""
WITH rules AS (
    SELECT *, is_open AND group_id IN (SELECT target FROM ({REMEDIATION_PLAN}) WHERE open_rules > 0) AS revoked
    FROM ({GROUP_RULES})
)
SELECT group_id, rule_index, rule.protocol, rule.from_port, rule.to_port,
       list_filter(rule.cidrs, lambda cidr: NOT revoked OR cidr IS DISTINCT FROM '0.0.0.0/0') AS cidrs,
       CASE WHEN NOT revoked THEN 'unchanged'
            WHEN len(cidrs) = 0 AND coalesce(len(rule.source_groups), 0) = 0 THEN 'removed'
            ELSE 'narrowed' END AS effect
FROM rules
"""

EXPOSED_INTERFACE_EGRESS = f"""
WITH exposed AS (
    SELECT interface_id, resource_id, count(DISTINCT group_id)::INTEGER AS open_group_count
    FROM (SELECT interface_id, resource_id, unnest(group_ids) AS group_id FROM network_interfaces)
    JOIN ({OPEN_INGRESS_RULES}) USING (group_id) GROUP BY ALL
)
SELECT interface_id, resource_id, open_group_count, coalesce(sum(bytes), 0)::BIGINT AS total_egress_bytes,
       count(bytes) AS flow_count
FROM exposed LEFT JOIN ({EGRESS_RECORDS}) USING (interface_id) GROUP BY ALL
"""

INDIRECT_GROUP_EXPOSURE = f"""
WITH RECURSIVE steps AS (SELECT unnest(rule.source_groups) AS source, group_id AS target FROM ({GROUP_RULES})),
reached (group_id, hops, origin_group_id) USING KEY (group_id) AS (
    SELECT DISTINCT group_id, 0, group_id FROM ({OPEN_INGRESS_RULES})
    UNION ALL
    SELECT target, min(hops) + 1, min(origin_group_id) FROM steps JOIN reached ON source = group_id
    WHERE target NOT IN (SELECT group_id FROM recurring.reached) GROUP BY target
)
SELECT group_id, hops, origin_group_id FROM security_groups LEFT JOIN reached USING (group_id)
"""
