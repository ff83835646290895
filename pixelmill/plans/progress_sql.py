"""DuckDB reference queries for the metric-log jobs. Tests compare the job outputs against them."""

MEASUREMENTS = """
SELECT run_id, epoch, step, split, metric, metric_value, logged_at FROM run_history
QUALIFY row_number() OVER (PARTITION BY run_id, epoch, step, split, metric
                           ORDER BY logged_at DESC, entry_id DESC) = 1
"""

LEARNING_RATES = """
SELECT run_id, step, CASE
    WHEN NOT isfinite(base_rate) THEN NULL
    WHEN decay_steps IS NULL THEN base_rate
    WHEN decay_steps > 0 AND isfinite(decay_rate) AND decay_rate > 0
        THEN base_rate * pow(decay_rate, step / decay_steps) END AS learning_rate
FROM (SELECT DISTINCT run_id, step FROM run_history) JOIN training_runs USING (run_id)
"""

DOWNSAMPLED_LOG = f"""
WITH m AS (SELECT * EXCLUDE (logged_at) FROM ({MEASUREMENTS}))
SELECT 'every_5000_steps' AS cadence, * FROM m WHERE step % 5000 = 0
UNION ALL SELECT 'every_6_epochs', * FROM m WHERE epoch % 6 = 0
UNION ALL SELECT 'last_of_epoch', * FROM m
    QUALIFY step = max(step) OVER (PARTITION BY run_id, epoch, split, metric)
"""

LEARNING_CURVES = """
SELECT run_id, epoch,
    max(metric_value) FILTER (split = 'train') AS train_pct,
    max(metric_value) FILTER (split = 'validation') AS validation_pct,
    max(metric_value) FILTER (split = 'test') AS test_pct
FROM (
    SELECT * FROM run_history
    WHERE metric = 'accuracy' AND isfinite(metric_value) AND split IN ('train', 'validation', 'test')
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split
                               ORDER BY step DESC, logged_at DESC, entry_id DESC) = 1
) GROUP BY run_id, epoch
"""

STOPPING_POINTS = f"""
WITH flagged AS (
    SELECT run_id, epoch, validation_pct,
        coalesce(validation_pct > max(validation_pct) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM ({LEARNING_CURVES}) WHERE validation_pct IS NOT NULL
), stalled AS (
    SELECT *, NOT bool_or(improves) OVER (PARTITION BY run_id ORDER BY epoch ROWS 2 PRECEDING) AS stops
    FROM flagged
), stopped AS (
    SELECT *, min(epoch) FILTER (stops) OVER (PARTITION BY run_id) AS stop_epoch FROM stalled
)
SELECT run_id, max(epoch) AS best_epoch, arg_max(validation_pct, epoch) AS best_pct, stop_epoch
FROM stopped WHERE improves AND (stop_epoch IS NULL OR epoch < stop_epoch) GROUP BY ALL
"""

OVERFITTING_GAPS = f"""
SELECT run_id, count(*) AS n_epochs, max(epoch) AS last_epoch,
    arg_max(train_pct - validation_pct, epoch) AS last_gap,
    avg(train_pct - validation_pct) AS mean_gap,
    first(epoch ORDER BY validation_pct DESC, epoch) AS peak_epoch,
    max(validation_pct) - arg_max(validation_pct, epoch) AS fall_from_peak
FROM ({LEARNING_CURVES}) WHERE train_pct IS NOT NULL AND validation_pct IS NOT NULL GROUP BY run_id
"""

LEADERBOARD = f"""
WITH curve AS ({LEARNING_CURVES}), best AS (
    SELECT run_id, first(epoch ORDER BY validation_pct DESC, epoch) AS best_epoch,
        max(validation_pct) AS best_pct
    FROM curve WHERE validation_pct IS NOT NULL GROUP BY run_id
)
SELECT run_id, preset,
    row_number() OVER (PARTITION BY preset ORDER BY best_pct DESC, best_epoch, run_id) AS place,
    best_epoch, best_pct,
    (SELECT arg_max(c.test_pct, epoch) FROM curve c
     WHERE c.run_id = best.run_id AND epoch <= best_epoch AND c.test_pct IS NOT NULL) AS test_pct,
    base_rate, l2
FROM best JOIN training_runs USING (run_id) WHERE preset IS NOT NULL
"""

RUN_RESULTS = """
WITH accuracies AS (
    SELECT * FROM run_history WHERE metric = 'accuracy' AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split
                               ORDER BY step DESC, logged_at DESC, entry_id DESC) = 1
), outcomes AS (
    SELECT run_id,
        first(logged_at ORDER BY metric_value DESC, epoch) FILTER (split = 'validation') AS best_at,
        arg_max(metric_value, epoch) FILTER (split = 'train') AS train_pct,
        arg_max(metric_value, epoch) FILTER (split = 'test') AS test_pct
    FROM accuracies GROUP BY run_id
), spans AS (
    SELECT run_id, count(DISTINCT epoch) AS n, max(logged_at) AS last_at FROM run_history GROUP BY run_id
)
SELECT run_id, preset, coalesce(n, 0) AS n_epochs,
    (epoch_us(last_at) - epoch_us(started_at)) / 3.6e9 AS hours,
    (epoch_us(best_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_best,
    train_pct, test_pct
FROM training_runs LEFT JOIN spans USING (run_id) LEFT JOIN outcomes USING (run_id)
"""
