"""Cross-parameter analyses: correlations, consistency checks, station clustering and river loads."""

from pyspark.sql import DataFrame, SparkSession

from rillgauge.functions.dates import is_before_year
from rillgauge.operators import loads, relations, typology
from rillgauge.operators.cleaning import (
    filter_positive_readings,
    filter_series_readings,
)
from rillgauge.plans import inputs
from rillgauge.providers import glorich
from rillgauge.schemas import SITE_KEY
from rillgauge.sources.tables import read_table

__all__ = [
    "parameter_correlations",
    "nutrient_balance_faults",
    "oxygen_temperature_model",
    "station_typology",
    "river_loads",
]

# Maps each nutrient total to its dissolved forms and the element's mass fraction in each ion.
NUTRIENT_FORMS = {
    "NTOT": {
        "NITRATE": 14.007 / 62.005,
        "NITRITE": 14.007 / 46.006,
        "AMMONIUM": 14.007 / 18.039,
    },
    "PTOT": {"PHOSPHATE": 30.974 / 94.971},
}
TYPOLOGY_FEATURES = {"z_ph": "pH", "z_nitrate": "NITRATE", "z_ptot": "PTOT"}


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between parameters sampled at the same station on the same day."""
    return relations.compute_same_day_correlations(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir))
    )


def nutrient_balance_faults(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """List samples whose dissolved nitrogen or phosphorus exceeds the reported total, which is physically impossible."""
    return relations.find_components_exceeding_total(
        filter_series_readings(inputs.observations(spark, data_dir)),
        NUTRIENT_FORMS,
        tolerance,
    )


def oxygen_temperature_model(
    spark: SparkSession, data_dir: str, *, first_test_year: int = 2012
) -> DataFrame:
    """Regress oxygen on temperature for each source and evaluate the fit on later years as a consistency check.

    The model is ``b0 + b1 * t + b2 * t**2``. A ``test_rmse`` that is not well below ``baseline_rmse``, the error of
    always predicting the training mean, indicates a problem in that source.
    """
    paired_readings = relations.pair_same_day_readings(
        filter_series_readings(inputs.load_trimmed_observations(spark, data_dir)),
        "WTEMP",
        "OXY",
    )
    return relations.evaluate_quadratic_fit(
        paired_readings, "origin", is_before_year("date", first_test_year)
    )


def station_typology(
    spark: SparkSession, data_dir: str, *, types: int = 4
) -> DataFrame:
    """Cluster stations into water types by their acidity and nutrient levels.

    Runs k-means on the standardised logarithms of each station's median pH, nitrate and total phosphorus.
    Stations missing any of the three are excluded.
    """
    station_features = typology.build_standardised_features(
        filter_positive_readings(inputs.observations(spark, data_dir)),
        TYPOLOGY_FEATURES,
    )
    return typology.k_means(
        station_features,
        list(TYPOLOGY_FEATURES),
        types,
        start_order=["z_nitrate", *SITE_KEY],
    )


def river_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual load, in tonnes, of each substance at each GLORICH station.

    Flux is the concentration in mg/l multiplied by the discharge of the same sample. ``days`` is the number of sampled
    days behind each estimate, which may be small.
    """
    readings = glorich.get_readings_with_discharge(
        read_table(spark, data_dir, "glorich_samples")
    )
    return loads.compute_yearly_loads(
        inputs.load_crosswalk(spark, data_dir).harmonise(readings, keep=["discharge"])
    )
