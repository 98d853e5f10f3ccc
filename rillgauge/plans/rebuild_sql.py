"""DuckDB SQL for the results of :mod:`rillgauge.plans.rebuild`."""

from rillgauge.plans.climatology_sql import build_harmonised_query
from rillgauge.plans.inputs_sql import LIMITS, build_monthly_statistics_query
from rillgauge.plans.preparation_sql import (
    GEMSTAT_OBSERVATIONS,
    GLORICH_OBSERVATIONS,
    STRICT_GEMSTAT_OBSERVATIONS,
    WATERBASE_OBSERVATIONS,
)
from rillgauge.plans.transforms_sql import build_normalised_query

_OTHER_SOURCES = f"({GLORICH_OBSERVATIONS}) UNION ALL ({WATERBASE_OBSERVATIONS})"
LENIENT_OBSERVATIONS = f"({GEMSTAT_OBSERVATIONS}) UNION ALL {_OTHER_SOURCES}"
STRICT_OBSERVATIONS = f"({STRICT_GEMSTAT_OBSERVATIONS}) UNION ALL {_OTHER_SOURCES}"

CLIMATOLOGY_FROM_RAW_TABLES = build_monthly_statistics_query(
    build_harmonised_query(LENIENT_OBSERVATIONS)
)

_TRIMMED = f"""
FROM ({build_harmonised_query(STRICT_OBSERVATIONS)}) LEFT JOIN ({LIMITS}) USING (param_code) WHERE (value > upper_limit) IS NOT TRUE
"""

NORMALISED_FROM_RAW_TABLES = build_normalised_query(
    build_monthly_statistics_query(_TRIMMED)
)
