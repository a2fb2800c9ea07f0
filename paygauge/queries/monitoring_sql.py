"""DuckDB SQL equivalents of the evaluation and training run reports."""

from paygauge.queries.postings_sql import with_decile

USABLE_SCORES = """
SELECT *, (prediction - label) ** 2 AS loss, (exp(prediction) - 1) - (exp(label) - 1) AS error
FROM scored_rows WHERE isfinite(label) AND isfinite(prediction)
"""

ERROR_METRICS = """
count(*) AS row_count, avg(loss) AS mse,
CASE WHEN min(label) < max(label) THEN 1 - avg(loss) / var_pop(label) END AS r2,
sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
"""

EVALUATION_METRICS = f"""
WITH usable AS ({USABLE_SCORES}),
batches AS (SELECT run, avg(loss) AS loss FROM usable GROUP BY run, batch_no)
SELECT run, coalesce(row_count, 0) AS row_count, total - coalesce(measures.row_count, 0) AS skipped_rows,
       mse, batch_loss, r2, rmse, mae
FROM (SELECT run, count(*) AS total FROM scored_rows GROUP BY run)
LEFT JOIN (SELECT run, {ERROR_METRICS} FROM usable GROUP BY run) measures USING (run)
LEFT JOIN (SELECT run, avg(loss) AS batch_loss FROM batches GROUP BY run) USING (run)
"""

ERROR_BY_CATEGORY = f"""
SELECT run, feature, code, count(*) AS row_count, avg(loss) AS mse, avg(error) AS bias,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM ({USABLE_SCORES}) UNPIVOT INCLUDE NULLS (code FOR feature IN (experience, employment, role))
GROUP BY run, feature, code
"""

ERROR_BY_SALARY_DECILE = f"""
SELECT run, salary_bin, count(*) AS row_count, avg(exp(label) - 1) AS mean_salary,
       avg(exp(prediction) - 1) AS mean_estimate, avg(abs(error)) AS mae
FROM ({with_decile(USABLE_SCORES, "label", group="run")})
GROUP BY run, salary_bin
"""

WORST_PREDICTIONS = f"""
SELECT run, row_number() OVER (PARTITION BY run ORDER BY abs(error) DESC, example_id, label, prediction)::INT AS place,
       example_id, exp(label) - 1 AS salary, exp(prediction) - 1 AS estimate, abs(error) AS abs_error
FROM (SELECT DISTINCT run, example_id, label, prediction, error FROM ({USABLE_SCORES}))
QUALIFY place <= 20
"""

RUN_COMPARISON = f"""
WITH usable AS ({USABLE_SCORES}),
losses AS (SELECT run, example_id, avg(loss) AS loss FROM usable GROUP BY ALL),
baseline AS (FROM losses WHERE run = (SELECT run FROM usable GROUP BY run ORDER BY count(*) DESC, run LIMIT 1))
SELECT losses.run, baseline.run AS baseline_run, count(*) AS shared_examples, avg(losses.loss) AS mse,
       avg(baseline.loss) AS baseline_mse, count(*) FILTER (baseline.loss - losses.loss > 1e-12) AS wins
FROM losses JOIN baseline ON losses.example_id = baseline.example_id AND losses.run != baseline.run
GROUP BY ALL
"""

LATEST_METRICS = """
SELECT experiment, run, metric, step, value
FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY experiment, run, metric, step
                           ORDER BY logged_at DESC, value DESC NULLS LAST) = 1
"""

BEST_EPOCHS = f"""
WITH current AS ({LATEST_METRICS}),
best AS (
    FROM current WHERE metric = 'val_loss' AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY experiment, run ORDER BY value, step) = 1
)
SELECT experiment, run, epochs_logged, step AS best_epoch, best.value AS best_val_loss, fit.value AS r2_score
FROM (SELECT experiment, run, count(*) AS epochs_logged FROM current WHERE metric = 'val_loss' GROUP BY ALL)
LEFT JOIN best USING (experiment, run)
LEFT JOIN (FROM current WHERE metric = 'r2_score') fit USING (experiment, run, step)
"""

LEARNING_CURVES = f"""
WITH epochs AS (
    SELECT experiment, run, step AS epoch, max(value) FILTER (metric = 'train_loss') AS train_loss,
           max(value) FILTER (metric = 'val_loss') AS val_loss, max(value) FILTER (metric = 'r2_score') AS r2_score,
           IF(isfinite(val_loss), val_loss, NULL) AS loss
    FROM ({LATEST_METRICS})
    WHERE metric IN ('train_loss', 'val_loss', 'r2_score')
    GROUP BY experiment, run, step
)
SELECT * EXCLUDE (loss), min(loss) OVER history AS best_so_far,
       coalesce(loss < coalesce(min(loss) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                'infinity'), false) AS saved
FROM epochs
WINDOW history AS (PARTITION BY experiment, run ORDER BY epoch)
"""

RUN_LEADERBOARD = f"""
SELECT experiment, run, rank() OVER (PARTITION BY experiment ORDER BY best_val_loss) AS place,
       best_epoch, best_val_loss,
       max(value) FILTER (name = 'optimizer') AS optimizer, max(value) FILTER (name = 'lr') AS lr,
       max(value) FILTER (name = 'lr_scheduler') AS lr_scheduler, max(value) FILTER (name = 'batch_size') AS batch_size
FROM ({BEST_EPOCHS}) LEFT JOIN run_params USING (experiment, run)
WHERE best_val_loss IS NOT NULL
GROUP BY experiment, run, best_epoch, best_val_loss
"""

PARAMETER_EFFECTS = f"""
SELECT experiment, name, value, count(*) AS runs, min(best_val_loss) AS lowest_loss,
       median(best_val_loss) AS median_loss, first(run ORDER BY best_val_loss, run) AS best_run
FROM ({BEST_EPOCHS}) JOIN (SELECT DISTINCT * FROM run_params) USING (experiment, run)
WHERE best_val_loss IS NOT NULL AND value IS NOT NULL
GROUP BY experiment, name, value
"""
