"""DuckDB reference SQL for the final state of update jobs and streams, using a view per table."""

from lumenfold.queries.features_sql import (
    AREA,
    PACKED_HISTORY,
    TRENDS,
    statistics_select_list,
    year_correlation,
)
from lumenfold.queries.ingestion_sql import VALIDATED_LINES_CTE


def _latest_records_query(table: str, order_by: str, update_id_expr: str) -> str:
    return f"""
    SELECT place_id, obs_year,
           if(isfinite(mean_light), mean_light, NULL) AS mean_light,
           if(isfinite(sum_light), sum_light, NULL) AS sum_light,
           if(isfinite(land_price), land_price, NULL) AS land_price, {update_id_expr} AS update_id
    FROM {table} WHERE place_id IS NOT NULL AND obs_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, obs_year ORDER BY {order_by}) = 1"""


_FEED_CTE = f"feed AS ({_latest_records_query('light_updates', 'issued_at DESC, update_id DESC', 'update_id')})"

_PANEL_CTE = f"""{_FEED_CTE},
loaded AS ({_latest_records_query("light_train", "row_id DESC", "NULL::BIGINT")}),
panel AS (
    SELECT *, 'kept' AS outcome FROM loaded ANTI JOIN feed USING (place_id, obs_year)
    UNION ALL SELECT *, 'updated' FROM feed SEMI JOIN loaded USING (place_id, obs_year)
    UNION ALL SELECT *, 'inserted' FROM feed ANTI JOIN loaded USING (place_id, obs_year)
)"""

_YEAR_WINDOW = "WINDOW history AS (PARTITION BY series ORDER BY obs_year)"

MERGED_PANEL = f"WITH {_PANEL_CTE} SELECT * FROM panel"

MERGED_PLACE_FEATURES = f"""
WITH {_PANEL_CTE}
SELECT place_id, bool_or(outcome != 'kept') AS refreshed, count(*) AS n_years,
       {statistics_select_list("place")}, {TRENDS}, count(*) FILTER (mean_light = 63) AS saturated_count
FROM (SELECT *, {AREA} AS area FROM panel) GROUP BY place_id"""

AFFECTED_HISTORY_FEATURES = f"""
WITH {_PANEL_CTE}
SELECT place_id, obs_year, {PACKED_HISTORY}
FROM (SELECT *, place_id AS series FROM panel) {_YEAR_WINDOW}
QUALIFY bool_or(outcome != 'kept') OVER history"""

FILE_LOAD_REPORT = f"""
WITH {VALIDATED_LINES_CTE}
SELECT lines.file_id, lines.folder, count(*) FILTER (lines.line_no != 1) AS n_lines,
       count(loaded.line_id) AS n_loaded, count(reason) AS n_rejected,
       count(*) FILTER (lines.line_no != 1 AND judged.line_id IS NULL) AS n_blank,
       count(land_price) AS n_priced
FROM light_csv_lines AS lines
LEFT JOIN judged ON lines.line_id = judged.line_id
LEFT JOIN loaded ON lines.line_id = loaded.line_id
GROUP BY ALL"""

CURRENT_PLACE_STATISTICS = f"""
WITH {_FEED_CTE}
SELECT place_id, count(*) AS n_years, min(mean_light) AS light_min, max(mean_light) AS light_max,
       avg(mean_light) AS light_mean, stddev_samp(mean_light) AS light_std,
       {year_correlation("mean_light")} AS light_corr_year,
       count(*) FILTER (mean_light = 63) AS saturated_count
FROM feed GROUP BY place_id"""

CURRENT_YEAR_STATISTICS = f"""
WITH {_FEED_CTE}, measured AS (SELECT *, {AREA} AS area FROM feed)
SELECT obs_year, measure, count(*) AS n_places, avg(v) AS mean_value, var_samp(v) AS var_value,
       stddev_samp(v) AS std_value
FROM (UNPIVOT measured ON mean_light, sum_light, area INTO NAME measure VALUE v) GROUP BY ALL"""

CURRENT_HISTORY_FEATURES = f"""
WITH {_FEED_CTE}
SELECT place_id, obs_year, {PACKED_HISTORY}
FROM (SELECT *, place_id AS series FROM feed) {_YEAR_WINDOW}"""
