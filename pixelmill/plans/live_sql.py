"""DuckDB reference queries used by the tests to verify the streaming monitoring jobs."""

from pixelmill.plans.evaluation_sql import LABELLED_PREDICTIONS

CURRENT_ACCURACIES = f"""
SELECT run_id, epoch, split, count(*) AS n, count(*) FILTER (hit) AS correct,
    100 * correct / n AS accuracy_pct, max(scored_at) AS last_scored_at
FROM ({LABELLED_PREDICTIONS}) GROUP BY run_id, epoch, split
"""

CURRENT_PROGRESS = """
SELECT run_id, split, metric, epoch, step, metric_value, logged_at FROM run_history
QUALIFY row_number() OVER (PARTITION BY run_id, split, metric
                           ORDER BY step DESC, logged_at DESC, entry_id DESC) = 1
"""

HOURLY_LOSSES = """
SELECT run_id, time_bucket(INTERVAL 1 HOUR, logged_at) AS window_start, count(*) AS n_entries,
    count(*) FILTER (NOT isfinite(metric_value)) AS n_diverged,
    avg(metric_value) FILTER (isfinite(metric_value)) AS mean_loss,
    min(metric_value) FILTER (isfinite(metric_value)) AS min_loss
FROM (SELECT DISTINCT * FROM run_history WHERE split = 'train' AND metric = 'loss')
GROUP BY ALL
"""
