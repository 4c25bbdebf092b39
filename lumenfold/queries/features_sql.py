"""DuckDB reference SQL for the feature jobs, using views named after the tables."""

from lumenfold.queries.ingestion_sql import POOLED_CTE
from lumenfold.schema import LIGHT_COLS, MEASURE_COLS

AREA = "sum_light / nullif(mean_light + 1e-3, 0)"
MEASURED_CTE = f"{POOLED_CTE}, measured AS (SELECT *, {AREA} AS area FROM pooled)"
LONG_VALUES_CTE = f"""{MEASURED_CTE},
long_values AS (UNPIVOT measured ON mean_light, sum_light, area INTO NAME measure VALUE v)"""

_OFFSETS = range(1, 22)
_STATISTICS = {
    "min": "min({0})",
    "max": "max({0})",
    "median": "quantile_cont({0}, 0.5)",
    "mean": "avg({0})",
    "std": "stddev_samp({0})",
    "var": "var_samp({0})",
    "range": "max({0}) - min({0})",
    "iqr": "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)",
    "q25": "quantile_cont({0}, 0.25)",
    "q50": "quantile_cont({0}, 0.5)",
    "q75": "quantile_cont({0}, 0.75)",
}


def statistics_select_list(group: str) -> str:
    """Build the SELECT list for the 33 statistics of a group."""
    return ", ".join(
        f"{template.format(m)} AS {m}_{name}_by_{group}"
        for m in MEASURE_COLS
        for name, template in _STATISTICS.items()
    )


def year_correlation(measure: str) -> str:
    """Build the SQL for a measure's correlation with the year, null if either is constant."""
    non_null_filter = f"FILTER ({measure} IS NOT NULL AND obs_year IS NOT NULL)"
    has_variance = f"count(DISTINCT {measure}) {non_null_filter} > 1 AND count(DISTINCT obs_year) {non_null_filter} > 1"
    return f"if({has_variance}, corr({measure}, obs_year), NULL)"


TRENDS = ", ".join(f"{year_correlation(m)} AS {m}_corr_year" for m in MEASURE_COLS)


def _lag(measure: str, offset: int) -> str:
    return f"if(series IS NULL, NULL, lag({measure}, {offset}) OVER history)"


_PRECEDING_ROWS_WINDOW = "(history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_PRIOR_MEANS = ", ".join(
    f"if({_lag(m, 1)} IS NULL, NULL, sum({m}) OVER {_PRECEDING_ROWS_WINDOW} / count(*) OVER {_PRECEDING_ROWS_WINDOW})"
    f" AS {m}_prior_mean"
    for m in LIGHT_COLS
)

# Requires a ``series`` column and a window named ``history`` partitioned by it.
PACKED_HISTORY = ", ".join(
    [
        *(
            f"[{', '.join(_lag(m, k) for k in _OFFSETS)}] AS {m}_lag"
            for m in LIGHT_COLS
        ),
        *(
            f"[{', '.join(f'{m} - {_lag(m, k)}' for k in _OFFSETS)}] AS {m}_diff"
            for m in LIGHT_COLS
        ),
        _PRIOR_MEANS,
    ]
)


def _group_join_query(key: str, aggregates: str) -> str:
    return f"""
    WITH {MEASURED_CTE}, grouped AS (SELECT {key}, {aggregates} FROM measured GROUP BY {key})
    SELECT is_train, row_id, measured.{key}, grouped.* EXCLUDE ({key})
    FROM measured LEFT JOIN grouped ON measured.{key} = grouped.{key}"""


def _history_query(select_list: str) -> str:
    return f"""
    WITH {POOLED_CTE}
    SELECT is_train, row_id, place_id, obs_year, {select_list}
    FROM (SELECT *, place_id AS series FROM pooled)
    WINDOW history AS (PARTITION BY series ORDER BY is_train DESC, row_id)"""


AREAS = f"WITH {MEASURED_CTE} SELECT * EXCLUDE (land_price) FROM measured"
PLACE_STATISTICS = _group_join_query("place_id", statistics_select_list("place"))
YEAR_STATISTICS = _group_join_query("obs_year", statistics_select_list("year"))
PLACE_TRENDS = _group_join_query("place_id", TRENDS)

SATURATION_COUNTS = f"""
WITH {POOLED_CTE}
SELECT is_train, row_id, place_id,
       count(place_id) FILTER (mean_light = 63) OVER (PARTITION BY place_id) AS saturated_count
FROM pooled"""

LAGS = _history_query(
    ", ".join(f"{_lag(m, k)} AS {m}_lag_{k}" for k in _OFFSETS for m in LIGHT_COLS)
)
DIFFERENCES = _history_query(
    ", ".join(
        f"{m} - {_lag(m, k)} AS {m}_diff_{k}" for k in _OFFSETS for m in LIGHT_COLS
    )
)
RUNNING_MEANS = _history_query(_PRIOR_MEANS)

HISTORY_BY_YEAR = f"""
WITH {POOLED_CTE}
SELECT is_train, row_id, place_id, obs_year, {PACKED_HISTORY}
FROM (SELECT *, if(obs_year IS NULL, NULL, place_id) AS series FROM pooled)
WINDOW history AS (PARTITION BY series ORDER BY obs_year, is_train DESC, row_id)"""

PLACE_SPREADS = f"""
WITH {LONG_VALUES_CTE}
SELECT place_id, measure, count(*) AS n_values, avg(v) AS mean_value,
       max(v) - min(v) AS value_range, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
       mad(v) AS median_deviation
FROM long_values WHERE place_id IS NOT NULL GROUP BY ALL"""

YEAR_LIGHT_SHARES = f"""
WITH {MEASURED_CTE}
SELECT is_train, row_id, area,
       if(obs_year IS NULL, NULL, sum_light)
           / nullif(sum(sum_light) OVER (PARTITION BY obs_year), 0) AS year_light_share
FROM measured"""

_RAW_COLUMNS = ("obs_year", *LIGHT_COLS)
_MEDIANS = ", ".join(
    f"median({c}::DOUBLE) FILTER (NOT isnan({c})) AS {c}" for c in _RAW_COLUMNS
)
_IMPUTED_COLUMNS = ", ".join(
    f"if(isfinite({c}), {c}, (SELECT if(isfinite(m.{c}), m.{c}, 0) FROM medians AS m)) AS {c}"
    for c in _RAW_COLUMNS
)
_IMPUTED_COUNT = " + ".join(f"if(isfinite(delivered.{c}), 0, 1)" for c in _RAW_COLUMNS)

MEDIAN_FILLED_READINGS = f"""
WITH {POOLED_CTE}, medians AS (SELECT {_MEDIANS} FROM light_train)
SELECT is_train, row_id, {_IMPUTED_COLUMNS}, {_IMPUTED_COUNT} AS n_replaced FROM delivered"""
