"""DuckDB reference queries for the parameter jobs. Tests compare the job outputs against them."""

CONSTANT_PARAMETERS = """
SELECT model, tensor, unnest(range(list_product(shape)::BIGINT)) AS idx, init_value AS weight
FROM model_tensors WHERE init_kind = 'constant'
"""

L2_PENALTIES = """
SELECT run_id, count(w) AS n_weights, coalesce(sum(w * w), 0) AS sum_squares,
    CASE WHEN isfinite(l2) THEN l2 * sum_squares / 2 END AS penalty
FROM (
    SELECT run_id, l2, CASE WHEN isfinite(weight)
        AND (tensor IN ('fc1_w', 'fc2_w') OR tensor = 'out_w' AND preset = 'mlp') THEN weight END AS w
    FROM run_params JOIN training_runs USING (run_id)
) GROUP BY run_id, l2
"""

WEIGHT_DECAY_TERMS = """
SELECT run_id, p.tensor, weight_decay AS coefficient, count(*) FILTER (isfinite(weight)) AS n_weights,
    weight_decay * coalesce(sum(weight * weight) FILTER (isfinite(weight)), 0) / 2 AS term
FROM run_params p JOIN training_runs USING (run_id)
JOIN model_tensors t
    ON t.tensor = p.tensor AND model = if(preset = 'conv_dropout', 'conv_basic', preset)
WHERE weight_decay IS NOT NULL
GROUP BY run_id, p.tensor, weight_decay
"""

_WITH_GRADIENTS = """
SELECT *, coalesce(isfinite(weight) AND isfinite(grad), false) AS updated,
    if(isfinite(velocity), velocity, 0) AS v
FROM run_params LEFT JOIN (SELECT DISTINCT * FROM run_grads) USING (run_id, tensor, idx)
"""

SGD_PARAMETERS = f"""
SELECT run_id, tensor, idx, if(updated, weight - 0.05 * grad, weight) AS new_weight, updated
FROM ({_WITH_GRADIENTS})
"""

MOMENTUM_PARAMETERS = f"""
SELECT run_id, tensor, idx,
    if(updated, weight + 0.98 * (0.98 * v - 0.00015 * grad) - 0.00015 * grad, weight) AS new_weight,
    if(updated, 0.98 * v - 0.00015 * grad, v) AS new_velocity, updated
FROM ({_WITH_GRADIENTS})
"""
