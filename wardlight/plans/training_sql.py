"""Expected results of the queries on hyperparameter search logs, expressed in DuckDB SQL."""

BEST_TRIALS = """
WITH winners AS (
    SELECT search_id, trial_id AS best_trial_id, trial_no AS best_trial_no, f1_macro AS best_f1,
           params AS best_params
    FROM search_trials WHERE f1_macro > 0 AND NOT isnan(f1_macro)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY f1_macro DESC, trial_no, trial_id) = 1),
costs AS (
    SELECT search_id, count(*) AS trials, count(*) FILTER (f1_macro IS NULL OR isnan(f1_macro)) AS failed,
           coalesce(sum(run_seconds) FILTER (isfinite(run_seconds)), 0) AS total_seconds
    FROM search_trials GROUP BY search_id)
SELECT * FROM costs LEFT JOIN winners USING (search_id)"""

MEAN_CURVES = """
SELECT trial_id, round_no, folds::INT AS folds, avg(log_loss) AS loss_mean, stddev_pop(log_loss) AS loss_std,
       avg(error_rate) AS error_mean, stddev_pop(error_rate) AS error_std, 1 - error_mean AS cv_score
FROM (SELECT DISTINCT *, count(DISTINCT fold) OVER (PARTITION BY trial_id) AS folds FROM trial_rounds)
WHERE isfinite(log_loss) AND isfinite(error_rate)
GROUP BY trial_id, round_no, folds HAVING count(*) = folds"""

STOPPING_POINTS = f"""
WITH watched AS (
    SELECT trial_id, round_no, cv_score, round(IF(folds > 1, error_mean, loss_mean), 9) AS x FROM ({MEAN_CURVES})),
improved AS (
    SELECT *, coalesce(x < min(x) OVER (PARTITION BY trial_id ORDER BY round_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best
    FROM watched),
tracked AS (
    SELECT *, max(round_no) FILTER (is_best) OVER (PARTITION BY trial_id ORDER BY round_no) AS best_round
    FROM improved),
ends AS (
    SELECT trial_id, round_no - best_round >= 50 AS stopped, round_no AS stop_round, best_round FROM tracked
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY stopped DESC, IF(stopped, round_no, -round_no)) = 1)
SELECT ends.*, x AS best_value, cv_score AS score
FROM ends JOIN watched ON ends.trial_id = watched.trial_id AND round_no = best_round"""
