"""DuckDB reference SQL for the ingestion jobs, using views named after the tables."""

POOLED_CTE = """
delivered AS (
    SELECT true AS is_train, * FROM light_train
    UNION ALL BY NAME SELECT false AS is_train, * FROM light_eval
),
pooled AS (
    SELECT is_train, row_id, place_id, obs_year,
           if(isfinite(mean_light), mean_light, NULL) AS mean_light,
           if(isfinite(sum_light), sum_light, NULL) AS sum_light,
           if(isfinite(land_price), land_price, NULL) AS land_price
    FROM delivered
)"""

_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_SPLIT_LINES_CTE = """
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1),
        lambda f: if(trim(f, ' ') LIKE '"%"', replace(trim(f, ' ')[2:-2], '""', '"'), f)) AS fields
    FROM light_csv_lines
),
headers AS (
    SELECT file_id, arg_min(fields, line_id) AS header FROM split WHERE line_no = 1 GROUP BY ALL
),
body AS (
    SELECT split.*, header,
           CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'quotes'
                WHEN len(fields) > coalesce(len(header), 0) THEN 'too_many_fields' END AS fault
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no != 1 AND trim(line_text, ' ') != ''
)"""


def _extract_field(column_name: str) -> str:
    expr = f"trim(fields[list_position(header, '{column_name}')], ' ')"
    return f"if(lower({expr}) IN ('', 'na', 'n/a', 'nan', 'null', 'inf', '-inf'), NULL, {expr})"


def _is_invalid_integer(expr: str, sql_type: str) -> str:
    is_valid = f"regexp_full_match({expr}, {_INTEGER_PATTERN}) AND try_cast({expr} AS {sql_type}) IS NOT NULL"
    return f"({expr} IS NOT NULL AND NOT ({is_valid}))"


def _number(expr: str) -> str:
    return f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


VALIDATED_LINES_CTE = f"""{_SPLIT_LINES_CTE},
entries AS (
    SELECT *, {_extract_field("PlaceID")} AS p, {_extract_field("Year")} AS y, {_extract_field("MeanLight")} AS m,
           {_extract_field("SumLight")} AS s, {_extract_field("AverageLandPrice")} AS l
    FROM body
),
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN {_is_invalid_integer("p", "BIGINT")} OR {_is_invalid_integer("y", "INTEGER")} THEN 'bad_integer'
        WHEN NOT regexp_full_match(m, {_DECIMAL_PATTERN}) OR NOT regexp_full_match(s, {_DECIMAL_PATTERN})
          OR NOT regexp_full_match(l, {_DECIMAL_PATTERN}) THEN 'bad_number' END AS reason
    FROM entries
),
loaded AS (
    SELECT line_id, folder, file_id, folder = 'train.csv' AS is_train,
           try_cast(p AS BIGINT) AS place_id, try_cast(y AS INTEGER) AS obs_year,
           {_number("m")} AS mean_light, {_number("s")} AS sum_light, {_number("l")} AS land_price
    FROM judged WHERE reason IS NULL
)"""

TYPED_CSV_ROWS = (
    f"WITH {VALIDATED_LINES_CTE} SELECT * EXCLUDE (folder, file_id) FROM loaded"
)

REJECTED_CSV_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, folder, file_id, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""

CSV_COLUMN_TYPES = f"""
WITH {_SPLIT_LINES_CTE},
declared AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no,
           unnest(header) AS column_name
    FROM headers
),
entries AS (
    SELECT declared.*, body.line_id, lower(trim(coalesce(fields[column_no], ''), ' ')) AS entry,
           entry NOT IN ('', 'na', 'n/a', 'nan', 'null') AS filled
    FROM declared LEFT JOIN body ON declared.file_id = body.file_id AND fault IS NULL
),
counted AS (
    SELECT file_id, column_no, column_name,
           count(*) FILTER (filled) AS n_values,
           count(line_id) FILTER (NOT filled) AS n_missing,
           count(try_cast(entry AS BIGINT)) FILTER (regexp_full_match(entry, {_INTEGER_PATTERN}))
               AS n_whole,
           count(*) FILTER (regexp_full_match(entry, {_DECIMAL_PATTERN}) OR entry IN ('inf', '-inf'))
               AS n_numbers
    FROM entries GROUP BY ALL
)
SELECT file_id, column_no, column_name,
       CASE WHEN n_values > 0 AND n_missing = 0 AND n_whole = n_values THEN 'bigint'
            WHEN n_numbers = n_values THEN 'double' ELSE 'string' END AS inferred_type,
       n_values, n_missing
FROM counted"""

POOLED_ROWS = f"WITH {POOLED_CTE} SELECT * FROM pooled"

NAMED_DATA_SETS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT requested_name, folder, count(line_id) AS n_rows, count(DISTINCT place_id) AS n_places,
       min(obs_year) AS first_year, max(obs_year) AS last_year
FROM (VALUES ('train', 'train.csv'), ('train.csv', 'train.csv'), ('evaluation', 'evaluation.csv'))
     AS requests(requested_name, folder)
LEFT JOIN loaded USING (folder)
GROUP BY ALL"""

PANEL_VIOLATIONS = f"""
WITH {POOLED_CTE},
marked AS (
    SELECT *, place_id IS NOT NULL AND obs_year IS NOT NULL AS keyed,
           row_number() OVER (PARTITION BY is_train, place_id, obs_year ORDER BY row_id) AS copy_no,
           max(obs_year) OVER (PARTITION BY is_train, place_id ORDER BY row_id) AS latest_year,
           count(DISTINCT is_train) OVER (PARTITION BY place_id) AS n_sides
    FROM pooled
)
SELECT is_train, count(row_id) AS n_rows,
       count(row_id) FILTER (NOT keyed) AS n_null_key,
       count(row_id) FILTER (mean_light IS NULL OR sum_light IS NULL) AS n_missing_measure,
       count(row_id) FILTER (mean_light + 1e-3 = 0) AS n_zero_divisor,
       count(row_id) FILTER (keyed AND copy_no > 1) AS n_repeated_key,
       count(row_id) FILTER (keyed AND latest_year > obs_year) AS n_out_of_order,
       count(place_id) FILTER (n_sides = 2) AS n_shared_place,
       if(is_train, count(row_id) FILTER (coalesce(land_price, -1) <= -1), NULL) AS n_bad_price
FROM (VALUES (true), (false)) AS sides(is_train) LEFT JOIN marked USING (is_train)
GROUP BY is_train"""

_READING_TYPES = {
    "row_id": "bigint",
    "place_id": "bigint",
    "obs_year": "int",
    "mean_light": "double",
    "sum_light": "double",
}
_COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               (min({name}) FILTER (isfinite({name})))::DOUBLE AS min_value,
               (max({name}) FILTER (isfinite({name})))::DOUBLE AS max_value,
               '{sql_type}' AS old_type, bool_or(isinf({name})) AS has_infinity
        FROM {table}"""
    for table, column_types in (
        ("light_train", _READING_TYPES | {"land_price": "double"}),
        ("light_eval", _READING_TYPES),
    )
    for name, sql_type in column_types.items()
)

NARROWEST_TYPES = f"""
SELECT * EXCLUDE (has_infinity), CASE
    WHEN min_value IS NULL THEN old_type
    WHEN old_type = 'double' THEN
        if(has_infinity OR greatest(-min_value, max_value) >= 3.4028234663852886e38,
           'double', 'float')
    WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
    WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
    WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
    ELSE 'bigint' END AS new_type
FROM ({_COLUMN_RANGES})"""

PRICE_LABELS = """
SELECT row_id,
       CASE WHEN reject_reason IS NULL THEN ln(1 + land_price) END AS label,
       CASE WHEN reject_reason IS NULL THEN greatest(land_price, 0) END AS restored_price,
       reject_reason
FROM (
    SELECT *, CASE WHEN land_price IS NULL OR NOT isfinite(land_price) THEN 'missing'
                   WHEN land_price <= -1 THEN 'too_low' END AS reject_reason
    FROM light_train
)"""
