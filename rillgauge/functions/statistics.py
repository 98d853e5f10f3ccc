"""Statistical expressions. The aggregates use fixed-size buffers, so Spark partially aggregates before the shuffle."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    expm1,
    get,
    least,
    lit,
    ln,
    shiftright,
    signum,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from rillgauge.functions.numbers import less_beyond_noise

# Coefficients of the rational approximations to the normal quantile in Wichura (1988), algorithm AS 241,
# as (numerator, denominator), highest power first.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.3871328727963666080,
    ),
    (
        5226.4952788528545610,
        28729.085735721942674,
        39307.895800092710610,
        21213.794301586595867,
        5394.1960214247511077,
        687.18700749205790830,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        0.24178072517745061177,
        1.2704582524523683826,
        3.6478483247632046050,
        5.7694972214606914055,
        4.6303378461565452959,
        1.4234371107496835773,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.0531916266377588219,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.8686913114561325910e-4,
        1.4875361290850614853e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


class OlsCoefficients(NamedTuple):
    """The coefficients of ``y = intercept + first * x1 + second * x2``."""

    intercept: Column
    first: Column
    second: Column


def coefficient_of_variation(std: Column | str, mean: Column | str) -> Column:
    """Return ``std / mean``, or null if the standard deviation is null or the mean is zero."""
    return try_divide(std, mean)


def is_constant(value: Column | str, tolerance: float = 0.0) -> Column:
    """Aggregate function: check whether all values in the group are equal within a relative ``tolerance``."""
    return ~less_beyond_noise(F.min(value), F.max(value), tolerance)


def value_range(value: Column | str) -> Column:
    """Aggregate function: return the maximum minus the minimum."""
    return F.max(value) - F.min(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation; null for one value, exactly 0 for constant values."""
    return when(value_range(value) > 0, stddev_samp(value)).when(count(value) > 1, 0.0)


def sample_skewness(value: Column | str, tolerance: float = 0.0) -> Column:
    """Aggregate function: return the bias-adjusted skewness; null for fewer than three values, 0 if constant."""
    n = count(value).cast("double")
    adjusted = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n >= 3, when(is_constant(value, tolerance), 0.0).otherwise(adjusted))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation; null instead of an ANSI error if either input is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def fit_two_predictor_ols(y: Column, x1: Column, x2: Column) -> OlsCoefficients:
    """Return aggregate expressions for the OLS fit of ``y`` on two predictors. All three columns must be non-null."""
    var_x1 = var_pop(x1)
    var_x2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_x1_y = covar_pop(x1, y)
    cov_x2_y = covar_pop(x2, y)
    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    beta1 = try_divide(cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2, determinant)
    beta2 = try_divide(cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2, determinant)
    return OlsCoefficients(avg(y) - beta1 * avg(x1) - beta2 * avg(x2), beta1, beta2)


def sorted_median(values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the middle two values for even lengths; null if empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def boxcox(value: Column | str, exponent: Column) -> Column:
    """Apply the Box-Cox transform ``(value ** exponent - 1) / exponent``; ``ln(value)`` at 0, null if value <= 0."""
    return when(exponent == 0, ln(value)).otherwise(
        expm1(exponent * ln(value)) / exponent
    )


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) of a probability in (0, 1), accurate to about 16 digits."""
    offset = probability - 0.5
    tail_distance = sqrt(-ln(least(probability, 1 - probability)))
    is_central = F.abs(offset) <= 0.425
    is_near_tail = tail_distance <= 5
    # A single polynomial with per-region coefficient lookups keeps the generated code small enough for the JVM.
    region = when(is_central, 0).when(is_near_tail, 1).otherwise(2)
    x = (
        when(is_central, 0.180625 - offset * offset)
        .when(is_near_tail, tail_distance - 1.6)
        .otherwise(tail_distance - 5)
    )

    def evaluate_poly(coefficients_by_region: Sequence[Sequence[float]]) -> Column:
        coefficients = (
            lit(list(region_values))[region]
            for region_values in zip(*coefficients_by_region)
        )
        return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)

    numerator, denominator = map(
        evaluate_poly,
        zip(_CENTRAL_COEFFICIENTS, _TAIL_COEFFICIENTS, _FAR_TAIL_COEFFICIENTS),
    )
    return when(is_central, offset).otherwise(signum(offset)) * numerator / denominator
