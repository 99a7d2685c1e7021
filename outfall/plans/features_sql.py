"""DuckDB SQL equivalents of the queries in :mod:`outfall.plans.features`."""

from outfall.plans.costs_sql import DAILY_EGRESS_COSTS, EGRESS_LINES, KEYS

CALENDAR_FEATURES = f"""
SELECT {KEYS}, daily_egress_cost_usd, (isodow(usage_date) - 1)::INTEGER AS day_of_week,
       day(usage_date)::INTEGER AS day_of_month, month(usage_date)::INTEGER AS month,
       weekofyear(usage_date)::INTEGER AS week_of_year, (isodow(usage_date) > 5)::INTEGER AS is_weekend
FROM ({DAILY_EGRESS_COSTS})
"""

USAGE_SERIES = f"""
SELECT service_code, region, usage_date, sum(amount)::DOUBLE AS usage_amount
FROM ({EGRESS_LINES}) WHERE usage_date IS NOT NULL GROUP BY ALL
"""

_LAG = """(
    SELECT usage_amount FROM series earlier
    WHERE earlier.service_code IS NOT DISTINCT FROM this.service_code
      AND earlier.region IS NOT DISTINCT FROM this.region AND earlier.usage_date = this.usage_date - {0}
)"""

USAGE_LAG_FEATURES = f"""
WITH series AS ({USAGE_SERIES})
SELECT *, {_LAG.format(1)} AS usage_lag_1d, {_LAG.format(7)} AS usage_lag_7d FROM series this
"""

USAGE_ROLLING_AVERAGE = f"""
SELECT *, CASE WHEN count(usage_amount) OVER recent = 7 THEN avg(usage_amount) OVER recent END AS rolling_avg_7
FROM ({USAGE_SERIES}) WINDOW recent AS (PARTITION BY service_code, region ORDER BY usage_date ROWS 6 PRECEDING)
"""

REGION_USAGE_SHARE = f"""
SELECT {KEYS}, sum(amount)::DOUBLE AS daily_egress_usage_amount,
       (sum(sum(amount)) OVER (PARTITION BY usage_date, region))::DOUBLE AS region_usage_amount,
       daily_egress_usage_amount / nullif(region_usage_amount, 0) AS usage_share
FROM ({EGRESS_LINES}) GROUP BY {KEYS}
"""

FEATURE_ROWS = f"""
SELECT *, daily_egress_cost_usd AS cost, daily_egress_usage_amount AS amount, isodow(usage_date) - 1 AS day_of_week,
       month(usage_date) AS month, [service_code, region, usage_type, day_of_week::VARCHAR, month::VARCHAR] AS labels
FROM ({DAILY_EGRESS_COSTS}) WHERE usage_date IS NOT NULL AND cost IS NOT NULL AND amount IS NOT NULL
"""

# Fit the preprocessor on a relation named `training` and return its means, scales and categories as one struct.
_FIT_PREPROCESSOR = """
SELECT struct_pack(
    means := [avg(cost), avg(amount)],
    scales := [coalesce(nullif(stddev_pop(cost), 0), 1), coalesce(nullif(stddev_pop(amount), 0), 1)],
    blocks := [list(DISTINCT service_code ORDER BY service_code), list(DISTINCT region ORDER BY region),
               list(DISTINCT usage_type ORDER BY usage_type),
               list(DISTINCT day_of_week ORDER BY day_of_week)::VARCHAR[],
               list(DISTINCT month ORDER BY month)::VARCHAR[]]) AS fit
FROM training"""

_FEATURE_VECTOR = """
list_concat(
    [(cost - fit.means[1]) / fit.scales[1], (amount - fit.means[2]) / fit.scales[2]],
    flatten([[(category IS NOT DISTINCT FROM labels[block])::DOUBLE FOR category IN fit.blocks[block]]
             FOR block IN [1, 2, 3, 4, 5]]))"""

COST_FEATURE_MATRIX = f"""
WITH training AS ({FEATURE_ROWS})
SELECT {KEYS}, daily_egress_cost_usd, daily_egress_usage_amount, {_FEATURE_VECTOR} AS features
FROM (SELECT *, ({_FIT_PREPROCESSOR}) AS fit FROM training)
"""

FITTED_PREPROCESSOR = f"""
WITH training AS ({FEATURE_ROWS}), fitted AS ({_FIT_PREPROCESSOR}), blocks AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS block, unnest(fit.blocks) AS categories,
           unnest(['service_code', 'region', 'usage_type', 'day_of_week', 'month']) AS source_column
    FROM fitted
), positions AS (
    SELECT 0 AS block, unnest([1, 2]) AS place, unnest(fit.means) AS mean, unnest(fit.scales) AS scale,
           unnest(['daily_egress_cost_usd', 'daily_egress_usage_amount']) AS source_column
    FROM fitted
    UNION ALL BY NAME
    SELECT block, generate_subscripts(categories, 1) AS place, source_column, unnest(categories) AS category FROM blocks
)
SELECT (row_number() OVER (ORDER BY block, place) - 1)::INTEGER AS feature_index,
       CASE block WHEN 0 THEN source_column ELSE source_column || '_' || coalesce(category, 'None') END AS feature_name,
       source_column, category, mean, scale
FROM positions
"""

FEATURES_FOR_NEW_DAYS = f"""
WITH marked AS (SELECT *, usage_date > max(usage_date) OVER () - 7 AS is_new FROM ({FEATURE_ROWS})),
     training AS (FROM marked WHERE NOT is_new)
SELECT {KEYS}, {_FEATURE_VECTOR} AS features, (5 - list_sum(features[3:]))::INTEGER AS unseen_count
FROM (SELECT *, ({_FIT_PREPROCESSOR}) AS fit FROM marked WHERE is_new) WHERE EXISTS (FROM training)
"""
