"""DuckDB SQL equivalents of the queries in :mod:`outfall.plans.costs`."""

KEYS = "usage_date, service_code, usage_type, region, resource_id"

EGRESS_TYPES = """(
    'DataTransfer-Out-Bytes', 'CloudFront-Bytes-Out', 'S3-Bytes-Out', 'EC2-Instances-DataTransfer-Out-Bytes',
    'RDS-DataTransfer-Out-Bytes', 'VPN-DataTransfer-Out-Bytes', 'DataTransfer-Out-Bytes (Internet)',
    'DataTransfer-Out-Bytes (Region-to-Region)', 'DataTransfer-Out-Bytes (Inter-Region)',
    'DataTransfer-Out-Bytes (AZ-to-AZ)'
)"""

_PARSE_AMOUNT = r"""
CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN TRY_CAST(trim({0}) AS DECIMAL(38, 12)) END"""

_TYPED_COLUMNS = f"""
    line_item_usage_account_id AS account_id, product_servicecode AS service_code,
    line_item_usage_type AS usage_type, product_region AS region, line_item_resource_id AS resource_id,
    resource_tags_user_application AS application, delivered_at,
    CASE WHEN translate(line_item_usage_start_date, '123456789', '000000000')
              IN ('0000-00-00 00:00:00', '0000-00-00T00:00:00Z')
         THEN try_strptime(line_item_usage_start_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']) END AS start,
    start::DATE AS usage_date,
    {_PARSE_AMOUNT.format("line_item_unblended_cost")} AS cost,
    {_PARSE_AMOUNT.format("line_item_blended_cost")} AS blended,
    {_PARSE_AMOUNT.format("line_item_usage_amount")} AS amount"""

TYPED_LINES = f"SELECT {_TYPED_COLUMNS} FROM billing_line_items"

EGRESS_LINES = f"SELECT * FROM ({TYPED_LINES}) WHERE usage_type IN {EGRESS_TYPES}"

_SUMS = "sum(cost)::DOUBLE AS daily_egress_cost_usd, sum(amount)::DOUBLE AS daily_egress_usage_amount"

DAILY_EGRESS_COSTS = f"SELECT {KEYS}, {_SUMS} FROM ({EGRESS_LINES}) GROUP BY ALL"

PREFIXED_EGRESS_COSTS = f"""
WITH split AS (
    SELECT *,
           CASE WHEN usage_type NOT IN {EGRESS_TYPES}
                THEN nullif(regexp_extract(usage_type, '^([A-Z]{{2,4}}[0-9]?)-', 1), '') END AS region_prefix,
           coalesce(substr(usage_type, length(region_prefix) + 2), usage_type) AS base_usage_type
    FROM ({TYPED_LINES})
)
SELECT {KEYS}, base_usage_type, region_prefix, {_SUMS}
FROM split WHERE base_usage_type IN {EGRESS_TYPES} GROUP BY ALL
"""

DAILY_COSTS_BY_APPLICATION = (
    f"SELECT {KEYS}, application, {_SUMS} FROM ({EGRESS_LINES}) GROUP BY ALL"
)

BILLING_VALIDATION = f"""
SELECT delivered_at, count(*) AS line_count,
       count(*) FILTER (usage_date IS NULL) AS bad_start,
       count(*) FILTER (cost IS NULL) AS bad_unblended_cost,
       count(*) FILTER (blended IS NULL) AS bad_blended_cost,
       count(*) FILTER (amount IS NULL) AS bad_usage_amount,
       count(*) FILTER (usage_date IS NULL OR cost IS NULL OR blended IS NULL OR amount IS NULL) AS bad_lines,
       count(*) FILTER (coalesce(resource_id, '') = '') AS missing_resource,
       count(*) FILTER (cost < 0) AS credit_lines
FROM ({TYPED_LINES}) GROUP BY ALL
"""

REFRESHED_LINES = f"""
WITH reports AS (
    SELECT * FROM (SELECT {_TYPED_COLUMNS} FROM billing_restatements) WHERE usage_date IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY usage_date)
)
SELECT * FROM ({EGRESS_LINES}) WHERE usage_date IS NULL OR usage_date NOT IN (SELECT usage_date FROM reports)
UNION ALL
SELECT * FROM reports WHERE usage_type IN {EGRESS_TYPES}
"""

REFRESH_DAILY_COSTS = f"SELECT {KEYS}, {_SUMS} FROM ({REFRESHED_LINES}) GROUP BY ALL"

RESTATEMENT_DELTAS = f"""
WITH old AS (SELECT struct_pack({KEYS}) AS key, sum(cost) AS cost FROM ({EGRESS_LINES}) GROUP BY ALL),
     new AS (SELECT struct_pack({KEYS}) AS key, sum(cost) AS cost FROM ({REFRESHED_LINES}) GROUP BY ALL)
SELECT unnest(coalesce(old.key, new.key)),
       CASE WHEN old.key IS NULL THEN 'added' WHEN new.key IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       old.cost::DOUBLE AS old_cost_usd, new.cost::DOUBLE AS new_cost_usd,
       (coalesce(new.cost, 0) - coalesce(old.cost, 0))::DOUBLE AS delta_usd
FROM old FULL JOIN new ON old.key IS NOT DISTINCT FROM new.key
WHERE old.key IS NULL OR new.key IS NULL OR old.cost IS DISTINCT FROM new.cost
"""

DAILY_COST_TREND = f"""
SELECT usage_date, sum(cost)::DOUBLE AS total_cost_usd, sum(amount)::DOUBLE AS total_usage_amount,
       count(DISTINCT nullif(resource_id, '')) AS resource_count
FROM ({EGRESS_LINES}) WHERE usage_date IS NOT NULL GROUP BY ALL
"""

COST_BY_SERVICE = f"""
SELECT service_code, sum(cost)::DOUBLE AS total_cost_usd, sum(amount)::DOUBLE AS total_usage_amount,
       sum(cost)::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)::DOUBLE AS cost_share
FROM ({EGRESS_LINES}) GROUP BY service_code
"""

COST_BREAKDOWN = f"""
SELECT CASE grouping(service_code, region, usage_type, application, resource_id)
           WHEN 31 THEN 'total' WHEN 15 THEN 'service_code' WHEN 23 THEN 'region' WHEN 27 THEN 'usage_type'
           WHEN 29 THEN 'application' WHEN 30 THEN 'resource_id' WHEN 7 THEN 'service_region'
           ELSE 'service_region_usage_type' END AS breakdown,
       service_code, region, usage_type, application, resource_id,
       sum(cost)::DOUBLE AS total_cost_usd, count(*) AS line_count
FROM ({EGRESS_LINES})
GROUP BY GROUPING SETS ((), service_code, region, usage_type, application, resource_id,
                        (service_code, region), (service_code, region, usage_type))
"""

DAILY_COST_SNAPSHOT = f"""
SELECT account_id, usage_date,
       CASE grouping(service_code, usage_type) WHEN 3 THEN 'day' WHEN 1 THEN 'service' ELSE 'usage_type' END AS grain,
       service_code, usage_type, sum(blended)::DOUBLE AS blended_cost_usd
FROM ({TYPED_LINES}) WHERE usage_date IS NOT NULL
GROUP BY account_id, usage_date, ROLLUP (service_code, usage_type)
"""

TOP_SPENDERS = f"""
SELECT (row_number() OVER (ORDER BY sum(cost) DESC, resource_id))::INTEGER AS place, resource_id,
       sum(cost)::DOUBLE AS total_cost_usd, count(DISTINCT usage_date)::INTEGER AS active_days
FROM ({EGRESS_LINES}) WHERE resource_id <> '' GROUP BY resource_id HAVING sum(cost) IS NOT NULL
QUALIFY place <= 10
"""

COST_SEASONALITY = f"""
SELECT service_code, (isodow(start) - 1)::INTEGER AS day_of_week, hour(start)::INTEGER AS hour_of_day,
       sum(cost)::DOUBLE AS total_cost_usd, count(DISTINCT usage_date)::INTEGER AS day_count,
       sum(cost)::DOUBLE / count(DISTINCT usage_date) AS mean_cost_usd
FROM ({EGRESS_LINES}) WHERE usage_date IS NOT NULL GROUP BY ALL
"""

_BOX_PLOT_CTES = f"""
daily AS ({DAILY_EGRESS_COSTS}),
box AS (
    SELECT quantile_cont(daily_egress_cost_usd, 0.25) AS q1, quantile_cont(daily_egress_cost_usd, 0.5) AS median,
           quantile_cont(daily_egress_cost_usd, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM daily
),
sided AS (
    SELECT *, CASE WHEN daily_egress_cost_usd < (SELECT low FROM box) THEN 'low'
                   WHEN daily_egress_cost_usd > (SELECT high FROM box) THEN 'high' END AS side
    FROM daily
)"""

COST_DISTRIBUTION = f"""
WITH {_BOX_PLOT_CTES}
SELECT count(daily_egress_cost_usd) AS row_count,
       (SELECT q1 FROM box) AS q1, (SELECT median FROM box) AS median, (SELECT q3 FROM box) AS q3,
       min(daily_egress_cost_usd) FILTER (side IS NULL) AS whisker_low,
       max(daily_egress_cost_usd) FILTER (side IS NULL) AS whisker_high,
       count(side) AS outlier_count
FROM sided
"""

COST_OUTLIERS = f"""
WITH {_BOX_PLOT_CTES}
SELECT {KEYS}, daily_egress_cost_usd, side,
       CASE side WHEN 'low' THEN (SELECT low FROM box) ELSE (SELECT high FROM box) END AS fence_usd
FROM sided WHERE side IS NOT NULL
"""

RESOURCE_BASELINE_SPIKES = f"""
WITH days AS (
    SELECT resource_id, usage_date, sum(cost) AS cost FROM ({EGRESS_LINES})
    WHERE usage_date IS NOT NULL AND cost IS NOT NULL AND resource_id <> '' GROUP BY ALL
), compared AS (
    SELECT *, sum(cost) OVER earlier AS week, count(*) OVER earlier AS seen FROM days
    WINDOW earlier AS (PARTITION BY resource_id ORDER BY usage_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT resource_id, usage_date, cost::DOUBLE AS cost_usd, week::DOUBLE / 7 AS baseline_usd,
       cost_usd / baseline_usd AS spike_ratio, cost_usd - baseline_usd AS excess_usd
FROM compared WHERE seen = 7 AND week > 0 AND 7 * cost > 5 * week
"""

DAILY_COST_ALARM = f"""
SELECT account_id, usage_date, sum(blended)::DOUBLE AS blended_cost_usd,
       CASE WHEN sum(blended) IS NULL THEN 'INSUFFICIENT_DATA' WHEN sum(blended) > 100 THEN 'ALARM' ELSE 'OK' END
           AS state
FROM ({TYPED_LINES})
WHERE service_code = 'Elastic Compute Cloud' AND usage_type = 'DataTransfer-Out-Bytes' AND usage_date IS NOT NULL
GROUP BY ALL
"""

ALARM_TRANSITIONS = f"""
SELECT account_id, usage_date,
       lag(state, 1, 'OK') OVER (PARTITION BY account_id ORDER BY usage_date) AS previous_state,
       state, blended_cost_usd
FROM ({DAILY_COST_ALARM}) WHERE state <> 'INSUFFICIENT_DATA' QUALIFY state <> previous_state
"""
