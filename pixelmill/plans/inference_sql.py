"""DuckDB reference queries used by the tests to verify the MLP inference jobs."""

from pixelmill.plans.ingestion_sql import VALID_CSV_LINES

_DENSE_NETWORK = f"""
elements AS (
    SELECT tensor[:-3] AS layer, tensor[-1] AS kind, shape[-1] AS n_out,
        unnest(vals)::DOUBLE AS v, unnest(range(len(vals))) AS i
    FROM model_tensors WHERE model = 'mlp'
), units AS (
    SELECT layer, i % n_out AS unit, list(v ORDER BY i) FILTER (kind = 'w') AS weights,
        max(v) FILTER (kind = 'b') AS bias
    FROM elements GROUP BY ALL
), lines AS (
    {VALID_CSV_LINES}
), fc1 AS (
    SELECT line_id, list(bias + list_dot_product(x, weights) ORDER BY unit) AS z
    FROM (SELECT line_id, 'fc1' AS layer, numbers::DOUBLE[] AS x FROM lines)
    JOIN units USING (layer) GROUP BY line_id
), fc2 AS (
    SELECT line_id, list(bias + list_dot_product(x, weights) ORDER BY unit) AS z
    FROM (SELECT line_id, 'fc2' AS layer, [greatest(v, 0) FOR v IN z] AS x FROM fc1)
    JOIN units USING (layer) GROUP BY line_id
), logits AS (
    SELECT line_id, list(bias + list_dot_product(x, weights) ORDER BY unit) AS z
    FROM (SELECT line_id, 'out' AS layer, [greatest(v, 0) FOR v IN z] AS x FROM fc2)
    JOIN units USING (layer) GROUP BY line_id
), scored AS (
    SELECT *, list_position(z, list_max(z)) - 1 AS prediction,
        [exp(v - list_max(z)) FOR v IN z] AS shifted
    FROM lines JOIN logits USING (line_id)
)
"""

FIRST_LAYER_OUTPUTS = f"WITH {_DENSE_NETWORK} SELECT line_id, z AS out_vals FROM fc1"

CSV_PREDICTIONS = f"""
WITH {_DENSE_NETWORK}
SELECT line_id, label, prediction, [e / list_sum(shifted) FOR e IN shifted] AS probability FROM scored
"""

HOLDOUT_ACCURACIES = f"""
WITH {_DENSE_NETWORK}, held_out AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (ORDER BY file_name, line_no, line_id) > 4 * count(*) OVER () // 5
)
SELECT label::INT AS label, count(line_id) AS n, count(*) FILTER (prediction = label) AS correct,
    100 * correct / nullif(n, 0) AS accuracy_pct
FROM range(10) AS classes(label) LEFT JOIN held_out USING (label) GROUP BY classes.label
"""
