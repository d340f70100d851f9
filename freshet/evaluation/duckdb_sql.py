"""Independent DuckDB reference queries for the evaluation jobs, run against the input tables."""

_LEVELS = "['rendah', 'sedang', 'tinggi', 'kritis']"
_VALID_PREDICTIONS = f"SELECT * FROM holdout_classes WHERE actual IN {_LEVELS} AND predicted IN {_LEVELS}"
# Filter NaN explicitly: DuckDB may skip a range check based on Parquet statistics, which omit NaN.
_VALID_SCORES = """
SELECT * FROM holdout_scores
WHERE label_banjir IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
"""
_F1_SCORE = """
coalesce(2 * precision_rate * recall_rate / nullif(precision_rate + recall_rate, 0), 0)
"""

CONFUSION_COUNTS = f"""
SELECT model_name, truth AS actual, guess AS predicted,
       count(*) FILTER (log.actual = truth AND log.predicted = guess) AS cases
FROM (SELECT *, unnest({_LEVELS}) AS guess
      FROM (SELECT *, unnest({_LEVELS}) AS truth FROM ({_VALID_PREDICTIONS}))) log
GROUP BY model_name, truth, guess
"""


def _class_metrics_sql(
    keys: str, predictions_sql: str = _VALID_PREDICTIONS, classes: str = _LEVELS
) -> str:
    return f"""
    SELECT {keys}, class_name, count(*) FILTER (actual = class_name) AS support,
           coalesce(avg(hit) FILTER (predicted = class_name), 0) AS precision_rate,
           coalesce(avg(hit) FILTER (actual = class_name), 0) AS recall_rate,
           {_F1_SCORE} AS f1, avg(hit) AS accuracy
    FROM (SELECT *, (actual = predicted)::INTEGER AS hit, unnest({classes}) AS class_name
          FROM ({predictions_sql}))
    GROUP BY {keys}, class_name
    """


def _add_averages_sql(per_class_sql: str) -> str:
    return f"""
    WITH levels AS ({per_class_sql})
    SELECT * FROM levels
    UNION ALL
    SELECT model_name, 'macro', sum(support)::BIGINT, avg(precision_rate), avg(recall_rate),
           avg(f1), min(accuracy)
    FROM levels GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum(support)::BIGINT, weighted_avg(precision_rate, support),
           weighted_avg(recall_rate, support), weighted_avg(f1, support), min(accuracy)
    FROM levels GROUP BY model_name
    """


CLASS_METRICS = _add_averages_sql(_class_metrics_sql("model_name"))

_BINARY_PREDICTIONS = f"""
SELECT model_name, if(label_banjir = 1, 'Banjir', 'Tidak Banjir') AS actual,
       if(score >= 0.5, 'Banjir', 'Tidak Banjir') AS predicted
FROM ({_VALID_SCORES})
"""

BINARY_CLASS_METRICS = _add_averages_sql(
    _class_metrics_sql("model_name", _BINARY_PREDICTIONS, "['Tidak Banjir', 'Banjir']")
)

BINARY_METRICS = f"""
SELECT model_name,
       count(*) FILTER (score >= 0.5 AND label_banjir = 1) AS true_pos,
       count(*) FILTER (score >= 0.5 AND label_banjir = 0) AS false_pos,
       count(*) FILTER (score < 0.5 AND label_banjir = 1) AS false_neg,
       count(*) FILTER (score < 0.5 AND label_banjir = 0) AS true_neg,
       (true_pos + true_neg) / count(*) AS accuracy,
       coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS precision_rate,
       coalesce(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall_rate,
       {_F1_SCORE} AS f1
FROM ({_VALID_SCORES})
GROUP BY model_name
"""

ROC_POINTS = f"""
SELECT DISTINCT model_name, score AS threshold,
       sum(label_banjir) OVER at_least::BIGINT AS true_pos,
       sum(1 - label_banjir) OVER at_least::BIGINT AS false_pos,
       true_pos / nullif(sum(label_banjir) OVER (PARTITION BY model_name), 0) AS tpr,
       false_pos / nullif(sum(1 - label_banjir) OVER (PARTITION BY model_name), 0) AS fpr
FROM ({_VALID_SCORES})
WINDOW at_least AS (PARTITION BY model_name ORDER BY score DESC)
"""

PRECISION_RECALL_POINTS = f"""
SELECT model_name, threshold, true_pos + false_pos AS flagged, true_pos,
       true_pos / flagged AS precision_rate, tpr AS recall_rate
FROM ({ROC_POINTS})
"""


def _rank_sum_auc_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, sum(label_banjir)::BIGINT AS positives, count(*) - positives AS negatives,
           (sum(mid_rank * label_banjir) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
          FROM ({_VALID_SCORES}))
    GROUP BY {keys}
    """


RANKING_METRICS = f"""
SELECT model_name, positives, negatives, roc_auc,
       if(roc_auc IS NULL, NULL, steps) AS average_precision
FROM ({_rank_sum_auc_sql("model_name")})
JOIN (SELECT model_name, sum(gain * precision_rate) AS steps
      FROM (SELECT *, recall_rate - lag(recall_rate, 1, 0)
                      OVER (PARTITION BY model_name ORDER BY threshold DESC) AS gain
            FROM ({PRECISION_RECALL_POINTS}))
      GROUP BY model_name) USING (model_name)
"""

FOLD_SCORES = f"""
SELECT *, avg(fold_score) OVER folds AS cv_mean, stddev_pop(fold_score) OVER folds AS cv_std
FROM (
    SELECT 'roc_auc' AS metric, model_name, fold, positives + negatives AS cases,
           roc_auc AS fold_score
    FROM ({_rank_sum_auc_sql("model_name, fold")})
    UNION ALL
    SELECT 'f1_weighted', model_name, fold, sum(support)::BIGINT, weighted_avg(f1, support)
    FROM ({_class_metrics_sql("model_name, fold")})
    GROUP BY model_name, fold)
WHERE fold IS NOT NULL
WINDOW folds AS (PARTITION BY metric, model_name)
"""

_VALID_METADATA_FILES = """
SELECT * FROM (SELECT *, if(json_valid(meta_json), meta_json, NULL) AS body FROM model_meta_files)
WHERE json_type(body) = 'OBJECT'
"""


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(body, {field}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN json_extract(body, {field})::DOUBLE END"""


METRIC_ROWS = f"""
SELECT file_id, metric, model_kind, saved_at, {_json_number_sql("metric")} AS metric_value
FROM (SELECT *, unnest(['accuracy', 'f1', 'f1_weighted', 'f1_macro', 'auc', 'auc_roc',
                        'avg_precision', 'cv_mean', 'cv_std', 'cv_auc_mean', 'cv_auc_std'])
                AS metric
      FROM ({_VALID_METADATA_FILES}))
WHERE metric_value IS NOT NULL
"""

LATEST_MODEL_METRICS = f"""
SELECT model_kind, file_id,
       CASE WHEN json_type(body, 'fitur_cols') = 'ARRAY'
            THEN json_array_length(body, 'fitur_cols')::INTEGER END AS feature_count,
       {_json_number_sql("'accuracy'")} AS accuracy,
       coalesce({_json_number_sql("'f1_weighted'")}, {_json_number_sql("'f1'")}) AS f1,
       coalesce({_json_number_sql("'auc_roc'")}, {_json_number_sql("'auc'")}) AS auc,
       coalesce({_json_number_sql("'cv_auc_mean'")}, {_json_number_sql("'cv_mean'")}) AS cv_score
FROM ({_VALID_METADATA_FILES})
QUALIFY row_number() OVER (PARTITION BY model_kind ORDER BY saved_at DESC, file_id DESC) = 1
"""
