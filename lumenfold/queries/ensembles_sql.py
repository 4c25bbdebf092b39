"""DuckDB reference SQL for reports on stored predictions, using views named after the tables."""

_STORE_CTE = """
fits AS (
    SELECT DISTINCT model, row_id, replica, fold, if(isfinite(prediction), prediction, NULL) AS p
    FROM stored_predictions
),
model_values AS (
    SELECT model, row_id, count(*) AS n, avg(p) AS v FROM fits WHERE p IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT *, ln(1 + land_price) AS label FROM stored_rows
    WHERE row_kind = 'train' AND isfinite(land_price) AND land_price > -1
),
errors AS (SELECT *, v - label AS e FROM model_values JOIN scored USING (row_id)),
board AS (
    SELECT model, count(*) AS n_scored, sqrt(avg(e * e)) AS score,
           (row_number() OVER (ORDER BY sqrt(avg(e * e)), model))::INTEGER AS score_rank
    FROM errors GROUP BY model
),
winning AS (
    SELECT row_id, place_id, obs_year, model, greatest(exp(v) - 1, 0) AS predicted_price,
           greatest(v, 0) AS pseudo_label
    FROM model_values JOIN board USING (model) JOIN stored_rows USING (row_id)
    WHERE score_rank = 1 AND row_kind = 'eval'
)"""

SEED_AVERAGES = f"""
WITH {_STORE_CTE}
SELECT model, row_id, fold, count(p) AS n_replicas, avg(p) AS prediction FROM fits GROUP BY ALL"""

MODEL_RANKING = f"WITH {_STORE_CTE} SELECT * FROM board"

SEED_SCORES = f"""
WITH {_STORE_CTE},
replica_values AS (
    SELECT model, replica, row_id, avg(p) AS v FROM fits WHERE p IS NOT NULL GROUP BY ALL
)
SELECT model, replica, count(*) AS n_scored, sqrt(avg((v - label) ** 2)) AS replica_score,
       any_value(score) AS model_score
FROM replica_values JOIN scored USING (row_id) JOIN board USING (model) GROUP BY ALL"""

ERRORS_BY_FOLD_AND_YEAR = f"""
WITH {_STORE_CTE},
sliced AS (
    SELECT model, 'fold' AS slice_by, fold AS slice_value, e FROM errors
    UNION ALL SELECT model, 'year', obs_year, e FROM errors
)
SELECT *, (row_number() OVER (PARTITION BY slice_by, slice_value ORDER BY score, model))::INTEGER
          AS score_rank
FROM (
    SELECT model, slice_by, slice_value, count(*) AS n_scored, sqrt(avg(e * e)) AS score,
           avg(e) AS bias
    FROM sliced WHERE slice_value IS NOT NULL GROUP BY ALL
)"""

ERROR_CORRELATIONS = f"""
WITH {_STORE_CTE}
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_rows,
       if(min(a.e) < max(a.e) AND min(b.e) < max(b.e), corr(a.e, b.e), NULL) AS correlation
FROM errors AS a JOIN errors AS b ON a.row_id = b.row_id AND a.model < b.model
GROUP BY a.model, b.model"""

PRICES_PER_MODEL = f"""
WITH {_STORE_CTE},
wanted AS (
    SELECT unnest((SELECT list(DISTINCT model) FROM fits)) AS model, row_id, place_id, obs_year
    FROM stored_rows WHERE row_kind = 'eval'
)
SELECT wanted.*, coalesce(n, 0) AS n_predictions, if(v < 0, 0, exp(v) - 1) AS predicted_price
FROM wanted LEFT JOIN model_values USING (model, row_id)"""

WINNER_PSEUDO_LABELS = (
    f"WITH {_STORE_CTE} SELECT * EXCLUDE (place_id, obs_year) FROM winning"
)

RELABELLED_TRAINING_TABLE = f"""
WITH {_STORE_CTE}
SELECT row_id, false AS is_pseudo, fold, place_id, obs_year, label FROM scored
UNION ALL SELECT row_id, true, -1, place_id, obs_year, pseudo_label FROM winning"""

STACKING_INPUTS = f"""
WITH {_STORE_CTE}
SELECT row_id, r.row_kind = 'train' AS is_train, r.fold, label,
       max(v) FILTER (model = 'forest') AS forest,
       max(v) FILTER (model = 'gbm_count') AS gbm_count,
       max(v) FILTER (model = 'gbm_deep') AS gbm_deep,
       max(v) FILTER (model = 'gbm_leaf') AS gbm_leaf,
       max(v) FILTER (model = 'kernel_bag') AS kernel_bag,
       max(v) FILTER (model = 'linear') AS linear
FROM stored_rows AS r LEFT JOIN scored USING (row_id) LEFT JOIN model_values USING (row_id)
WHERE r.row_kind IN ('train', 'eval') GROUP BY ALL"""
