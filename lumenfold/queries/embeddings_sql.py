"""DuckDB SQL for the place-by-year matrix. Expects views named after the input tables."""

from lumenfold.queries.features_sql import LONG_VALUES_CTE

_CELLS_CTE = f"""{LONG_VALUES_CTE},
cells AS (
    SELECT place_id, measure, obs_year, avg(v) AS cell
    FROM long_values WHERE place_id IS NOT NULL AND obs_year IS NOT NULL GROUP BY ALL
)"""


def _history_array(measure: str) -> str:
    years = range(2001, 2023)
    cells = (
        f"max(cell) FILTER (measure = '{measure}' AND obs_year = {year})"
        for year in years
    )
    return f"[{', '.join(cells)}] AS {measure}_at"


PLACE_HISTORIES = f"""
WITH {_CELLS_CTE}
SELECT place_id, {_history_array("area")}, {_history_array("mean_light")}, {_history_array("sum_light")}
FROM cells GROUP BY place_id"""

STANDARDIZED_HISTORIES = f"""
WITH {_CELLS_CTE},
matrix AS (
    SELECT place_id,
           unnest((SELECT list(DISTINCT struct_pack(measure, obs_year)) FROM cells),
                  recursive := true)
    FROM (SELECT DISTINCT place_id FROM cells)
),
entries AS (
    SELECT *, coalesce(cell, 0) AS entry
    FROM matrix LEFT JOIN cells USING (place_id, measure, obs_year)
)
SELECT place_id, measure, obs_year, cell IS NULL AS was_missing,
       if(min(entry) OVER col = max(entry) OVER col, 0,
          (entry - avg(entry) OVER col) / stddev_pop(entry) OVER col) AS z_score
FROM entries WINDOW col AS (PARTITION BY measure, obs_year)"""
