"""DuckDB reference queries for :mod:`outfall.plans.combined`."""

from outfall.plans.costs_sql import (
    COST_BY_SERVICE,
    COST_DISTRIBUTION,
    DAILY_COST_TREND,
    DAILY_EGRESS_COSTS,
    EGRESS_LINES,
    EGRESS_TYPES,
    TYPED_LINES,
)
from outfall.plans.traffic_sql import (
    CLASSIFIED_RECORDS,
    EGRESS_RECORDS,
    HOURLY_BYTES_TREND,
    HOURLY_EGRESS_FLOWS,
    TOP_DESTINATIONS,
)

COSTS_WITH_DAILY_FLOWS = f"""
SELECT * FROM ({DAILY_EGRESS_COSTS}) LEFT JOIN (
    SELECT flow_date AS usage_date, sum(bytes)::BIGINT AS day_egress_bytes,
           sum(packets)::BIGINT AS day_egress_packets, count(*) AS day_flow_count
    FROM ({EGRESS_RECORDS}) GROUP BY ALL
) USING (usage_date)
"""

FLOWS_BY_OWNER = f"""
SELECT flow_date, n.interface_id IS NOT NULL AS known_interface, resource_id, application,
       sum(bytes)::BIGINT AS total_egress_bytes, count(*) AS flow_count,
       count(DISTINCT f.interface_id) AS interface_count
FROM ({EGRESS_RECORDS}) f LEFT JOIN network_interfaces n ON f.interface_id = n.interface_id GROUP BY ALL
"""

RECORDS_WITH_OWNER = f"""
SELECT resource_id, flow_date AS usage_date, destination_ip, bytes
FROM ({EGRESS_RECORDS}) JOIN network_interfaces USING (interface_id) WHERE resource_id <> ''
"""

COST_TRAFFIC_FEATURES = f"""
WITH billed AS (
    SELECT resource_id, usage_date, sum(cost)::DOUBLE AS cost_usd, sum(amount)::DOUBLE AS billed_bytes
    FROM ({EGRESS_LINES}) WHERE usage_date IS NOT NULL AND resource_id <> '' GROUP BY ALL
), observed AS (
    SELECT resource_id, usage_date, sum(bytes)::BIGINT AS bytes, count(*) AS flows,
           count(DISTINCT destination_ip) AS destinations
    FROM ({RECORDS_WITH_OWNER}) GROUP BY ALL
)
SELECT resource_id, usage_date, cost_usd, billed_bytes, coalesce(bytes, 0) AS observed_bytes,
       coalesce(flows, 0) AS flow_count, coalesce(destinations, 0) AS destination_count,
       observed_bytes / nullif(billed_bytes, 0) AS observed_share
FROM billed FULL JOIN observed USING (resource_id, usage_date)
"""

DESTINATION_COST_ATTRIBUTION = f"""
WITH billed AS (
    SELECT resource_id, usage_date, sum(cost)::DOUBLE AS cost FROM ({EGRESS_LINES})
    WHERE usage_date IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, bytes::DOUBLE / (sum(bytes) OVER (PARTITION BY resource_id, usage_date))::DOUBLE AS share
    FROM ({RECORDS_WITH_OWNER})
)
SELECT usage_date, destination_ip, sum(cost * coalesce(share, 1)) AS attributed_cost_usd,
       coalesce(sum(bytes), 0)::BIGINT AS attributed_bytes
FROM billed LEFT JOIN shares USING (resource_id, usage_date) GROUP BY ALL
"""

RESOURCE_ID_PARTS = """
WITH ids AS (
    SELECT line_item_resource_id AS resource_id FROM billing_line_items
    UNION SELECT resource_id FROM workflow_events UNION SELECT resource_id FROM remediation_requests
), split AS (
    SELECT resource_id, CASE WHEN resource_id LIKE 'arn:%:%:%:%:%' THEN string_split(resource_id, ':') END AS arn,
           string_split_regex(array_to_string(arn[6:], ':'), '[/:]') AS rest
    FROM ids WHERE resource_id <> ''
)
SELECT resource_id, split_part(resource_id, '/', -1) AS resource_name,
       CASE WHEN contains(resource_id, ':::') THEN regexp_replace(resource_id, '(?s)^.*:::', '') END AS bucket_name,
       nullif(arn[3], '') AS service, nullif(arn[4], '') AS region, nullif(arn[5], '') AS account_id,
       CASE WHEN len(rest) > 1 THEN nullif(rest[1], '') END AS resource_type
FROM split
"""

EXPLORATION_REPORT = f"""
SELECT 'daily_cost' AS section, usage_date::VARCHAR AS label, total_cost_usd AS value FROM ({DAILY_COST_TREND})
UNION ALL SELECT 'service_cost', service_code, total_cost_usd FROM ({COST_BY_SERVICE})
UNION ALL SELECT 'cost_box', unnest(['whisker_low', 'q1', 'median', 'q3', 'whisker_high']),
                 unnest([whisker_low, q1, median, q3, whisker_high])
          FROM ({COST_DISTRIBUTION}) WHERE EXISTS ({EGRESS_LINES})
UNION ALL SELECT 'hourly_bytes', strftime(hour_start, '%Y-%m-%d %H:00'), total_egress_bytes FROM ({HOURLY_BYTES_TREND})
UNION ALL SELECT 'top_destination', destination_ip, total_egress_bytes FROM ({TOP_DESTINATIONS})
"""

MONTHLY_DASHBOARD = f"""
WITH costs AS (
    SELECT date_trunc('month', usage_date)::DATE AS month_start, service_code, sum(cost)::DOUBLE AS total_cost_usd,
           count(DISTINCT nullif(resource_id, '')) AS resource_count
    FROM ({EGRESS_LINES}) WHERE usage_date IS NOT NULL GROUP BY ALL
), traffic AS (
    SELECT date_trunc('month', flow_date)::DATE AS month_start, sum(bytes)::BIGINT AS month_egress_bytes
    FROM ({EGRESS_RECORDS}) GROUP BY ALL
)
SELECT this.*, previous.total_cost_usd AS previous_month_cost_usd, month_egress_bytes
FROM costs this
LEFT JOIN costs previous ON previous.month_start + INTERVAL 1 MONTH = this.month_start
                        AND previous.service_code IS NOT DISTINCT FROM this.service_code
LEFT JOIN traffic ON traffic.month_start = this.month_start
"""

DATE_RANGE_BACKFILL = f"""
WITH sources AS (
    SELECT 'costs' AS job, usage_date AS data_date, count(*) AS source_count,
           count(*) FILTER (usage_type IN {EGRESS_TYPES}) AS egress_count
    FROM ({TYPED_LINES}) GROUP BY ALL
    UNION ALL SELECT 'flows', flow_date, count(*), count(*) FILTER (is_egress) FROM ({CLASSIFIED_RECORDS}) GROUP BY ALL
), kept AS (
    SELECT 'costs' AS job, usage_date AS data_date, count(*) AS row_count,
           sum(daily_egress_cost_usd) AS stored_cost_usd, NULL::BIGINT AS stored_bytes
    FROM ({DAILY_EGRESS_COSTS}) GROUP BY ALL
    UNION ALL
    SELECT 'flows', flow_date, count(*), NULL, sum(total_egress_bytes)::BIGINT FROM ({HOURLY_EGRESS_FLOWS}) GROUP BY ALL
)
SELECT job, data_date, date_trunc('month', data_date)::DATE AS range_start, last_day(data_date) AS range_end,
       source_count, egress_count, coalesce(row_count, 0) AS stored_count, stored_cost_usd, stored_bytes
FROM sources LEFT JOIN kept USING (job, data_date) WHERE data_date IS NOT NULL
"""
