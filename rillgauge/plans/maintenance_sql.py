"""DuckDB SQL equivalents of the jobs in :mod:`rillgauge.plans.maintenance`, each written as a full recomputation."""

from rillgauge.plans.climatology_sql import HARMONISED_DELIVERIES, MONTHLY_CLIMATOLOGY
from rillgauge.plans.inputs_sql import (
    MONTHLY_KEY,
    build_monthly_statistics_query,
    nan_to_null,
)
from rillgauge.plans.rebuild_sql import LENIENT_OBSERVATIONS, STRICT_OBSERVATIONS

CLIMATOLOGY_WITH_LAST_DELIVERY = build_monthly_statistics_query(
    HARMONISED_DELIVERIES, "max(delivered_at) AS last_delivered_at"
)

ACTIVE_RESULTS = f"""
SELECT result_id, monitoring_site_identifier AS station_id, observed_property_determinand_code AS param_code,
       phenomenon_time_sampling_date AS date_text, {nan_to_null("result_observed_value")} AS value, result_uom AS unit,
       record_status, reported_at
FROM (SELECT DISTINCT ON (result_id) * FROM waterbase_observations ORDER BY reported_at DESC)
WHERE record_status IS DISTINCT FROM 'withdrawn'
"""

COUNTS_AROUND_REPLACEMENT = f"""
SELECT origin, param_code, count(*) FILTER (earlier) AS rows_before, count(*) FILTER (NOT earlier) AS rows_after,
       count(DISTINCT station_id) FILTER (earlier) AS stations_before,
       count(DISTINCT station_id) FILTER (NOT earlier) AS stations_after
FROM (SELECT *, true AS earlier FROM ({LENIENT_OBSERVATIONS}) UNION ALL SELECT *, false FROM ({STRICT_OBSERVATIONS}))
GROUP BY origin, param_code
"""

RELEASE_CHANGES = f"""
SELECT {MONTHLY_KEY}, if(o.count IS NULL, 'added', 'updated') AS change, o.count AS old_count, n.count AS new_count,
       o.mean AS old_mean, n.mean AS new_mean,
       o.count > 1 AND round(o.cv, 9) < 0.5 AS old_stable, n.count > 1 AND round(n.cv, 9) < 0.5 AS new_stable
FROM ({MONTHLY_CLIMATOLOGY}) n
LEFT JOIN ({build_monthly_statistics_query(f"FROM ({HARMONISED_DELIVERIES}) WHERE year(delivered_at) < 2017")}) o
    USING ({MONTHLY_KEY})
WHERE o.count IS DISTINCT FROM n.count
"""
