"""DuckDB reference queries for the feature map jobs. Tests compare the jobs' output against them."""

_WELL_FORMED = """
SELECT * FROM feature_maps
WHERE height > 0 AND width > 0 AND channels > 0
    AND len(vals) = height::HUGEINT * width * channels
    AND len(vals) = len([v FOR v IN vals IF isfinite(v)])
"""

_CELLS = f"""
SELECT map_id, layer, height, width, channels, i, v::DOUBLE AS v,
    i // (width * channels) AS y, i // channels % width AS x, i % channels AS c
FROM (SELECT * EXCLUDE (vals), unnest(vals) AS v, unnest(range(len(vals))) AS i
      FROM ({_WELL_FORMED}))
"""

BIASED_MAPS = f"""
SELECT map_id, layer,
    list_transform(m.vals, lambda v, i: v::DOUBLE + t.vals[(i - 1) % channels + 1]) AS out_vals
FROM ({_WELL_FORMED}) m JOIN model_tensors t
    ON model = 'conv_basic' AND tensor = layer || '_b' AND len(t.vals) = channels
"""

RECTIFIED_MAPS = """
SELECT map_id, [if(v < 0, 0::FLOAT, v) FOR v IN vals] AS out_vals,
    len([v FOR v IN vals IF v > 0 AND NOT isnan(v)])::INT AS n_active
FROM feature_maps
"""

TANH_MAPS = (
    "SELECT map_id, [tanh(v::DOUBLE) FOR v IN vals] AS out_vals FROM feature_maps"
)

POOLED_MAPS = f"""
WITH by_row AS (
    SELECT *, unnest([r FOR r IN range((height + 1) // 2)
                      IF y - 2 * r + height % 2 BETWEEN 0 AND 2]) AS out_y
    FROM ({_CELLS})
), by_window AS (
    SELECT *, unnest([r FOR r IN range((width + 1) // 2)
                      IF x - 2 * r + width % 2 BETWEEN 0 AND 2]) AS out_x
    FROM by_row
), maxima AS (
    SELECT map_id, height, width, channels, out_y, out_x, c, max(v)::FLOAT AS v
    FROM by_window GROUP BY ALL
)
SELECT map_id, (height + 1) // 2 AS out_height, (width + 1) // 2 AS out_width, channels,
    list(v ORDER BY out_y, out_x, c) AS out_vals
FROM maxima GROUP BY ALL
"""

NORMALISED_MAPS = f"""
SELECT map_id, list(v / pow(1 + 0.001::DOUBLE / 9 * energy, 0.75) ORDER BY i) AS out_vals
FROM (
    SELECT *, sum(v * v) OVER (PARTITION BY map_id, y, x ORDER BY c
                               ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS energy
    FROM ({_CELLS})
) GROUP BY map_id
"""

FLAT_VECTORS = f"""
SELECT map_id, layer, len(vals)::INT AS n_features, vals AS out_vals FROM ({_WELL_FORMED})
"""

DENSE_OUTPUTS = f"""
WITH layers AS (
    SELECT layer, w.shape[1] AS n_in, w.shape[2] AS n_out, w.vals AS matrix, b.vals AS bias
    FROM (VALUES ('pool2', 'fc1'), ('fc1', 'fc2'), ('fc2', 'out')) AS chain(layer, successor)
    JOIN model_tensors w ON w.model = 'conv_basic' AND w.tensor = successor || '_w'
    JOIN model_tensors b ON b.model = 'conv_basic' AND b.tensor = successor || '_b'
), units AS (
    SELECT layer, n_in, i % n_out AS unit, list(w::DOUBLE ORDER BY i) AS weights
    FROM (SELECT layer, n_in, n_out, unnest(matrix) AS w, unnest(range(len(matrix))) AS i FROM layers)
    GROUP BY ALL
), biases AS (
    SELECT layer, unnest(bias) AS b, unnest(range(n_out)) AS unit FROM layers
)
SELECT map_id, m.layer, list(b + list_dot_product(vals::DOUBLE[], weights) ORDER BY unit) AS out_vals
FROM units JOIN biases USING (layer, unit)
JOIN ({_WELL_FORMED}) m ON m.layer = units.layer AND len(vals) = n_in
GROUP BY ALL
"""
