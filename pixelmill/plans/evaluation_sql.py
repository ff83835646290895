"""DuckDB reference queries used by the tests to verify the evaluation jobs."""

from pixelmill.plans.optimisation_sql import L2_PENALTIES

_SCORES = """
SELECT *, list_position(z, top) - 1 AS prediction, [e / list_sum(shifted) FOR e IN shifted] AS p
FROM (
    SELECT *, list_max(z) AS top, [exp(v - list_max(z)) FOR v IN z] AS shifted
    FROM (
        SELECT DISTINCT ON (score_id) *,
            CASE WHEN len(logits) = 10 AND len([v FOR v IN logits IF isfinite(v)]) = 10
                THEN logits::DOUBLE[] END AS z
        FROM eval_scores
    )
)
"""

LABELLED_PREDICTIONS = f"""
SELECT s.*, label, prediction = label AS hit, top - z[label + 1] AS margin,
    ln(list_sum(shifted)) + (top - z[label + 1]) AS loss
FROM ({_SCORES}) s JOIN images USING (image_id)
WHERE z IS NOT NULL AND label BETWEEN 0 AND 9
"""

LABELLED_SCORES = """
SELECT DISTINCT ON (score_id) score_id, run_id, epoch, split, image_id, logits, label
FROM eval_scores JOIN images USING (image_id)
"""

PROBABILITIES = f"SELECT score_id, p AS probability FROM ({_SCORES})"

PREDICTIONS = (
    f"SELECT score_id, image_id, prediction, top::FLOAT AS top_logit FROM ({_SCORES})"
)

CROSS_ENTROPIES = f"SELECT score_id, label, loss FROM ({LABELLED_PREDICTIONS})"

RECTIFIED_LOG_LOSSES = f"""
SELECT score_id, label, greatest(z[label + 1], 0) AS activation,
    -ln(greatest(z[label + 1], 1e-10)) AS loss
FROM ({LABELLED_PREDICTIONS})
"""

BINARY_CROSS_ENTROPIES = f"""
SELECT score_id, label,
    -list_sum(list_transform([least(greatest(v, 1e-10), 1 - 1e-10) FOR v IN p],
                             lambda a, k: ln(if(k = label + 1, a, 1 - a)))) AS loss
FROM ({LABELLED_PREDICTIONS})
"""

MEAN_LOSSES = f"""
SELECT run_id, epoch, split, count(*) AS n, avg(loss) AS mean_loss FROM ({LABELLED_PREDICTIONS}) GROUP BY ALL
"""

REGULARIZED_COSTS = f"""
SELECT run_id, split, epoch, mean_loss, penalty, mean_loss + penalty AS cost
FROM ({MEAN_LOSSES}) JOIN ({L2_PENALTIES}) USING (run_id)
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, split)
"""

ACCURACIES = f"""
SELECT run_id, epoch, split, count(*) AS n, count(*) FILTER (hit) AS correct,
    100 * correct / n AS accuracy_pct, (100 * correct // n)::INT AS whole_pct
FROM ({LABELLED_PREDICTIONS}) GROUP BY run_id, epoch, split
"""

_ORDERED_PREDICTIONS = f"""
SELECT run_id, epoch, split, hit, count(*) OVER (PARTITION BY run_id, epoch, split) AS n,
    row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY image_id, score_id) - 1 AS pos
FROM ({LABELLED_PREDICTIONS})
"""

FULL_BATCH_ACCURACIES = f"""
SELECT run_id, epoch, split, n, n // 32 * 32 AS n_scored,
    count(*) FILTER (hit AND pos < n // 32 * 32) AS correct, 100 * correct / n AS accuracy_pct
FROM ({_ORDERED_PREDICTIONS}) GROUP BY run_id, epoch, split, n
"""

RUNNING_ACCURACIES = f"""
SELECT run_id, epoch, split, batch_id, batch_rows, correct_so_far,
    100 * correct_so_far / n AS running_pct
FROM (
    SELECT run_id, epoch, split, n, pos // 32 AS batch_id, count(*)::INT AS batch_rows,
        (sum(count(*) FILTER (hit)) OVER (PARTITION BY run_id, epoch, split ORDER BY batch_id)
        )::BIGINT AS correct_so_far
    FROM ({_ORDERED_PREDICTIONS}) GROUP BY run_id, epoch, split, n, batch_id
)
"""

CONFUSION_COUNTS = f"""
WITH last_epoch AS (
    SELECT * FROM ({LABELLED_PREDICTIONS}) QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, split)
), grid AS (
    SELECT run_id, split, (cell // 10)::INT AS label, (cell % 10)::INT AS prediction, epoch
    FROM (SELECT *, unnest(range(100)) AS cell
          FROM (SELECT DISTINCT run_id, split, epoch FROM last_epoch))
)
SELECT grid.*, count(score_id) AS n
FROM grid LEFT JOIN last_epoch USING (run_id, split, label, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORTS = f"""
WITH cells AS ({CONFUSION_COUNTS}), predicted AS (
    SELECT run_id, split, prediction AS label, sum(n) AS n_predicted FROM cells GROUP BY ALL
), actual AS (
    SELECT run_id, split, label, sum(n)::BIGINT AS support, sum(n) FILTER (label = prediction) AS hits
    FROM cells GROUP BY ALL
), classes AS (
    SELECT *, hits / nullif(n_predicted, 0) AS "precision", hits / nullif(support, 0) AS recall,
        2 * hits / nullif(n_predicted + support, 0) AS f1
    FROM actual JOIN predicted USING (run_id, split, label)
)
SELECT run_id, split, label::VARCHAR AS scope, support, "precision", recall, f1,
    NULL::DOUBLE AS accuracy
FROM classes
UNION ALL
SELECT run_id, split, 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1),
    sum(hits) / sum(support)
FROM classes GROUP BY run_id, split
"""

WORST_ERRORS = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY margin DESC, score_id))::INT AS place,
    score_id, epoch, image_id, label, prediction, margin
FROM ({LABELLED_PREDICTIONS}) WHERE NOT hit QUALIFY place <= 10
"""
