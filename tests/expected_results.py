"""Reference SQL queries by job name, for the jobs whose results can be expressed in SQL."""

from rillgauge.plans import (
    audits_sql,
    chemistry_sql,
    climatology_sql,
    geography_sql,
    maintenance_sql,
    outliers_sql,
    overview_sql,
    preparation_sql,
    rebuild_sql,
    time_series_sql,
    transforms_sql,
)
from rillgauge.streaming import jobs_sql

EXPECTED_SQL = {
    "rebuild_climatology": rebuild_sql.CLIMATOLOGY_FROM_RAW_TABLES,
    "rebuild_normalised_with_restart": rebuild_sql.NORMALISED_FROM_RAW_TABLES,
    "prepare_gemstat": preparation_sql.GEMSTAT_OBSERVATIONS,
    "extract_gemstat_strict": preparation_sql.STRICT_GEMSTAT_OBSERVATIONS,
    "prepare_glorich": preparation_sql.GLORICH_OBSERVATIONS,
    "prepare_waterbase": preparation_sql.WATERBASE_OBSERVATIONS,
    "melt_glorich_samples": preparation_sql.UNPIVOTED_SAMPLES,
    "union_station_lists": preparation_sql.ALL_STATIONS,
    "harmonise_observations": climatology_sql.HARMONISED_OBSERVATIONS,
    "harmonise_by_reported_unit": climatology_sql.HARMONISED_FROM_SOURCE_UNITS,
    "cleaning_rejects": climatology_sql.REJECTED_OBSERVATIONS,
    "monthly_climatology": climatology_sql.MONTHLY_CLIMATOLOGY,
    "export_by_parameter": climatology_sql.NUMBERED_MONTHLY_LINES,
    "station_month_matrix": climatology_sql.STATION_MONTH_MATRIX,
    "observations_csv_round_trip": climatology_sql.OBSERVATIONS_READ_FROM_TEXT,
    "station_type_counts": audits_sql.STATION_TYPE_COUNTS,
    "station_filter_counts": audits_sql.STATION_FILTER_COUNTS,
    "station_reference_audit": audits_sql.STATION_REFERENCE_PROBLEMS,
    "gemstat_rejection_reasons": audits_sql.STRICT_OUTCOME_COUNTS,
    "glorich_cell_quality": audits_sql.CELL_QUALITY,
    "raw_quality_counts": audits_sql.RAW_VALUE_QUALITY,
    "matched_value_counts": audits_sql.MATCHED_VALUE_COUNTS,
    "detection_limit_bias": audits_sql.CENSORING_BIAS,
    "cleaning_stage_counts": audits_sql.CLEANING_STAGE_COUNTS,
    "date_validity_counts": audits_sql.DATE_VALIDITY_COUNTS,
    "crosswalk_coverage": audits_sql.CROSSWALK_COVERAGE,
    "unit_catalogue": audits_sql.UNIT_CATALOGUE,
    "mixed_unit_report": audits_sql.MIXED_UNITS,
    "harmonised_units": audits_sql.COMMON_UNITS,
    "preview_observations": overview_sql.FIRST_OBSERVATIONS,
    "coverage_totals": overview_sql.COVERAGE_TOTALS,
    "observed_year_range": overview_sql.YEAR_RANGE,
    "yearly_coverage": overview_sql.NON_NULL_COUNTS_BY_YEAR,
    "observation_skew": outliers_sql.OBSERVATIONS_WITH_SKEW,
    "upper_quantiles": outliers_sql.UPPER_QUANTILES,
    "iterative_outlier_limits": outliers_sql.CLIPPED_LIMITS,
    "box_summary_by_origin": outliers_sql.BOXPLOTS_BY_ORIGIN,
    "box_outliers": outliers_sql.BOXPLOT_OUTLIERS,
    "source_distribution_distance": outliers_sql.ORIGIN_DISTANCES,
    "trim_observations": outliers_sql.TRIMMED_OBSERVATIONS,
    "trim_and_gate_counts": outliers_sql.TRIM_AND_GATE_COUNTS,
    "gate_sensitivity": outliers_sql.GATE_SENSITIVITY,
    "percentile_trimmed_climatology": outliers_sql.PERCENTILE_TRIMMED_MONTHLY,
    "normalise_distributions": transforms_sql.NORMALISED_MONTHLY,
    "fit_boxcox": transforms_sql.BOXCOX_FITS,
    "apply_saved_boxcox": transforms_sql.STANDARDISED_LATER_OBSERVATIONS,
    "box_summary_transformed": transforms_sql.TRANSFORMED_BOXPLOTS,
    "transformed_histogram": transforms_sql.TRANSFORMED_HISTOGRAM,
    "parameter_captions": transforms_sql.PARAMETER_CAPTIONS,
    "transform_comparison": transforms_sql.TRANSFORM_COMPARISON,
    "monthly_series": time_series_sql.TRAILING_MONTHLY_MEANS,
    "seasonal_profiles": time_series_sql.MONTH_PROFILES,
    "seasonal_anomalies": time_series_sql.SEASONAL_OUTLIERS,
    "decimal_slip_suspects": time_series_sql.MAGNITUDE_ERRORS,
    "record_completeness": time_series_sql.RECORD_COMPLETENESS,
    "same_day_replicates": time_series_sql.DUPLICATE_DAYS,
    "station_trends": time_series_sql.LINEAR_TRENDS,
    "level_shifts": time_series_sql.CHANGE_POINTS,
    "seasonal_kendall": time_series_sql.SEASONAL_KENDALL_TRENDS,
    "fill_climatology_gaps": time_series_sql.FILLED_CLIMATOLOGY,
    "parameter_correlations": chemistry_sql.PARAMETER_CORRELATIONS,
    "nutrient_balance_faults": chemistry_sql.PARTS_ABOVE_TOTAL,
    "oxygen_temperature_model": chemistry_sql.OXYGEN_TEMPERATURE_FITS,
    "river_loads": chemistry_sql.YEARLY_LOADS,
    "grid_climatology": geography_sql.DEGREE_GRID,
    "station_moves": geography_sql.OTHER_POSITIONS,
    "colocated_stations": geography_sql.COLOCATED_SITES,
    "cross_source_duplicates": geography_sql.SHARED_MEASUREMENTS,
    "consolidate_sources": geography_sql.CONSOLIDATED_OBSERVATIONS,
    "station_clusters": geography_sql.SITE_CLUSTERS,
    "incremental_climatology_merge": maintenance_sql.CLIMATOLOGY_WITH_LAST_DELIVERY,
    "upsert_waterbase_results": maintenance_sql.ACTIVE_RESULTS,
    "replace_one_source": maintenance_sql.COUNTS_AROUND_REPLACEMENT,
    "climatology_release_diff": maintenance_sql.RELEASE_CHANGES,
    "stream_prepare_waterbase": jobs_sql.PREPARED_WATERBASE_VERSIONS,
    "stream_harmonise": jobs_sql.HARMONISED_DELIVERIES,
    "stream_monthly_climatology": jobs_sql.MONTHLY_WITH_STABILITY,
    "stream_limit_alerts": jobs_sql.LIMIT_ALERTS,
    "stream_delivery_quality": jobs_sql.WEEKLY_DELIVERY_QUALITY,
}
