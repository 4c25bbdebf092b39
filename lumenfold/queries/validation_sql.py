"""DuckDB reference SQL for fold splits and the bucket-mean model, using a view per table."""

_ASSIGNED_FOLD = "((place_id % 5 + 5) % 5)::INTEGER"
_ALL_FOLDS = "unnest([0, 1, 2, 3, 4])"

FOLD_ROLES = f"""
SELECT fold, row_id, place_id, if(fold = {_ASSIGNED_FOLD}, 'validation', 'train') AS role
FROM (SELECT *, {_ALL_FOLDS} AS fold FROM light_train WHERE place_id IS NOT NULL)"""

FOLD_ROLES_WITH_PSEUDO_ROWS = f"""
SELECT split_no, row_id, row_kind = 'pseudo' AS is_pseudo,
       if(row_kind = 'train' AND fold = split_no, 'validation', 'train') AS role
FROM (SELECT *, {_ALL_FOLDS} AS split_no FROM stored_rows)
WHERE row_kind = 'pseudo' OR (row_kind = 'train' AND fold BETWEEN 0 AND 4)"""

_LIGHT_BUCKET = "if(isfinite(mean_light), floor(mean_light / 7), 'inf'::DOUBLE)"

BUCKET_MEAN_PREDICTIONS = f"""
WITH labelled AS (
    SELECT true AS is_train, row_id, {_ASSIGNED_FOLD} AS fold, {_LIGHT_BUCKET} AS band,
           ln(1 + land_price) AS label
    FROM light_train WHERE place_id IS NOT NULL AND isfinite(land_price) AND land_price > -1
),
wanted AS (
    SELECT *, {_ALL_FOLDS} AS model FROM (
        SELECT * FROM labelled
        UNION ALL BY NAME SELECT false AS is_train, row_id, {_LIGHT_BUCKET} AS band FROM light_eval
    )
),
per_band AS (
    SELECT model, band, avg(label) AS in_band FROM wanted WHERE fold != model GROUP BY ALL
),
per_model AS (SELECT model, avg(label) AS overall FROM wanted WHERE fold != model GROUP BY ALL)
SELECT is_train, row_id, fold, avg(coalesce(in_band, overall)) AS prediction
FROM wanted LEFT JOIN per_band USING (model, band) LEFT JOIN per_model USING (model)
WHERE fold IS NULL OR fold = model
GROUP BY ALL"""
