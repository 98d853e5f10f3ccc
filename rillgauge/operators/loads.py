"""Estimate river loads: the mass of a substance transported past a station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, dayofyear, lit, make_date, year

from rillgauge.operators.cleaning import drop_null_rows

# Concentration units equivalent to grams per cubic metre of water.
GRAMS_PER_CUBIC_METRE_UNITS = ("mg/l", "ppm")
_GRAMS_PER_SECOND_TO_TONNES_PER_DAY = 0.0864


def compute_yearly_loads(observations: DataFrame) -> DataFrame:
    """Compute the sampled ``days``, their ``mean_flux`` in g/s and ``load_tonnes`` per station, parameter and year.

    ``observations`` must be harmonised and include each sample's ``discharge`` in m^3/s. Sampled days are weighted
    equally, and their mean flux is extrapolated to the whole year.
    """
    concentrations = drop_null_rows(observations, "station_id").filter(
        col("unit").isin(*GRAMS_PER_CUBIC_METRE_UNITS)
    )
    daily_groups = concentrations.filter("discharge >= 0").groupBy(
        "station_id", "param_code", "date"
    )
    daily_fluxes = daily_groups.agg(avg(col("value") * col("discharge")).alias("flux"))
    yearly_fluxes = daily_fluxes.groupBy(
        "station_id", "param_code", year("date").alias("year")
    ).agg(count("*").cast("int").alias("days"), avg("flux").alias("mean_flux"))
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    return yearly_fluxes.withColumn(
        "load_tonnes",
        col("mean_flux") * _GRAMS_PER_SECOND_TO_TONNES_PER_DAY * days_in_year,
    )
