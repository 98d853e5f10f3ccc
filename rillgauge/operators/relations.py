"""Correlations, consistency checks and regressions between parameters measured in the same sample."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    ln,
    posexplode,
    skewness,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rillgauge.functions.numbers import ABSOLUTE_TOLERANCE, less_when_rounded
from rillgauge.functions.statistics import (
    correlation,
    fit_two_predictor_ols,
    value_range,
)
from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import materialise
from rillgauge.schemas import SITE_KEY

_SITE_DATE_KEY = (*SITE_KEY, "date")


def compute_same_day_correlations(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the correlation matrix of the parameters' daily mean log values, one row per cell above the diagonal.

    Readings are first averaged to one value per station, day and parameter. Each task then partially aggregates
    its days into matrix cells, so only those cells are shuffled and no self-join is needed.
    """
    log_means = readings.groupBy(*_SITE_DATE_KEY, "param_code").agg(
        avg(ln("value")).alias("level")
    )
    site_days = log_means.groupBy(*_SITE_DATE_KEY).agg(
        sort_array(collect_list(struct("param_code", "level"))).alias("day")
    )
    param_pairs = (
        site_days.select("day", posexplode("day").alias("index", "b"))
        .select(explode(F.slice("day", 1, col("index"))).alias("a"), "b")
        .select("a.param_code", "b.param_code", "a.level", "b.level")
        .toDF("param_a", "param_b", "a", "b")
    )
    both_vary = least(value_range("a"), value_range("b")) >= ABSOLUTE_TOLERANCE
    matrix = param_pairs.groupBy("param_a", "param_b").agg(
        count("*").alias("sample_days"),
        when(both_vary, correlation("a", "b")).alias("correlation"),
    )
    return matrix.filter(col("sample_days") >= min_days)


def find_components_exceeding_total(
    readings: DataFrame,
    components_by_total: Mapping[str, Mapping[str, float]],
    tolerance: float,
) -> DataFrame:
    """Return the station days on which an element's measured components sum to more than its measured total.

    ``components_by_total`` maps each total's code to its component codes, with the fraction of the element in each.
    """
    codes = [
        code
        for total_code, fractions in components_by_total.items()
        for code in (total_code, *fractions)
    ]
    daily_means = _pivot_daily_averages(readings, {code: code for code in codes})
    mass_balances = [
        struct(
            lit(total_code).alias("total_code"),
            col(total_code).alias("total"),
            sum(
                zeroifnull(code) * fraction for code, fraction in fractions.items()
            ).alias("sum_of_parts"),
        )
        for total_code, fractions in components_by_total.items()
    ]
    daily_balances = daily_means.select(*_SITE_DATE_KEY, inline(array(*mass_balances)))
    ratio = try_divide("sum_of_parts", "total")
    return daily_balances.filter(
        less_when_rounded(lit(1 + tolerance), ratio)
    ).withColumn("ratio", ratio)


def pair_same_day_readings(
    readings: DataFrame, predictor: str, response: str
) -> DataFrame:
    """Return the station days that have both parameters, with their daily averages as ``x`` and ``y``."""
    return _pivot_daily_averages(readings, {"x": predictor, "y": response}).dropna(
        subset=["x", "y"]
    )


def evaluate_quadratic_fit(df: DataFrame, by: str, is_training: Column) -> DataFrame:
    """Fit ``y = b0 + b1 * x + b2 * x**2`` on each group's training rows and compute the RMSE on its test rows.

    ``baseline_rmse`` is the error of always predicting the training mean. Groups with fewer than three
    distinct training ``x`` values are underdetermined and are dropped.
    """
    x, y, centre, root = map(col, ("x", "y", "centre", "root"))
    dataset = materialise(df.select(by, x, y, is_training.alias("training")))
    training = dataset.filter("training")

    # Fit on orthogonal linear and quadratic terms, which stays numerically stable even with extreme values of x.
    x_stats = training.groupBy(by).agg(
        avg(x).alias("centre"),
        (avg(x) + skewness(x) * stddev_pop(x)).alias("root"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    intercept, linear, quadratic = fit_two_predictor_ols(
        y, x - centre, (x - centre) * (x - root)
    )
    has_three_distinct_x = bool_or(
        less_when_rounded(col("low"), x) & less_when_rounded(x, col("high"))
    )
    fits = (
        LookupTable(x_stats, [by])
        .attach(training)
        .groupBy(by, centre, root)
        .agg(
            count("*").alias("train_cases"),
            (intercept - linear * centre + quadratic * centre * root).alias("b0"),
            (linear - quadratic * (centre + root)).alias("b1"),
            quadratic.alias("b2"),
            avg(y).alias("average"),
            has_three_distinct_x.alias("determined"),
        )
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(when(~col("training"), (y - prediction) ** 2)))

    metrics = (
        LookupTable(fits.filter("determined"), [by])
        .attach(dataset)
        .groupBy(by, "train_cases", "b0", "b1", "b2")
        .agg(
            count_if(~col("training")).alias("test_cases"),
            rmse(col("b0") + col("b1") * x + col("b2") * x * x).alias("test_rmse"),
            rmse(col("average")).alias("baseline_rmse"),
        )
    )
    return metrics.select(
        by, "train_cases", "test_cases", "b0", "b1", "b2", "test_rmse", "baseline_rmse"
    )


def _pivot_daily_averages(
    readings: DataFrame, codes_by_column: Mapping[str, str]
) -> DataFrame:
    param_code = col("param_code")
    averages = [
        avg(when(param_code == code, col("value"))).alias(name)
        for name, code in codes_by_column.items()
    ]
    return (
        readings.filter(param_code.isin(*codes_by_column.values()))
        .groupBy(*_SITE_DATE_KEY)
        .agg(*averages)
    )
