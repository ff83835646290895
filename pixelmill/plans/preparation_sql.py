"""DuckDB reference queries for the preparation jobs. Tests compare the job outputs against them."""

INTERLEAVED_PIXELS = """
SELECT image_id,
    CASE WHEN len(pixels) = 3072 AND list_count(pixels) = 3072
        THEN list_select(pixels, [1024 * (i % 3) + i // 3 + 1 FOR i IN range(3072)])
    END AS interleaved
FROM images
"""

SCALED_PIXELS = (
    "SELECT image_id, [(v / 255)::FLOAT FOR v IN pixels] AS features FROM images"
)

ONE_HOT_TARGETS = """
SELECT image_id, label,
    CASE WHEN label IS NOT NULL THEN [(k = label)::INT FOR k IN range(10)] END AS target
FROM images
"""

SHAPE_STATUS = """
SELECT image_id, len(pixels)::INT AS n_values,
    CASE WHEN pixels IS NULL THEN 'missing'
         WHEN len(pixels) <> 3072 THEN 'wrong_length'
         WHEN list_count(pixels) <> 3072 THEN 'null_pixel'
         ELSE 'ok' END AS status
FROM images
"""

_TRAINING_IMAGES = """
SELECT image_id, shard, shard_pos, label,
    row_number() OVER (ORDER BY shard[12:]::BIGINT, shard_pos, image_id) - 1 AS pos,
    count(*) OVER () AS n
FROM images WHERE regexp_full_match(shard, 'data_batch_[0-9]{1,18}')
"""

LOAD_POSITIONS = f"SELECT image_id, shard, shard_pos, pos FROM ({_TRAINING_IMAGES})"

VALIDATION_SPLIT = f"""
SELECT image_id, label,
    if(pos < 904 * n // 1000, 'train', 'validation') AS split,
    if(pos < 904 * n // 1000, pos, pos - 904 * n // 1000) AS split_pos
FROM ({_TRAINING_IMAGES})
"""

SPLIT_SIZES = f"""
WITH members AS (
    SELECT split, image_id, label FROM ({VALIDATION_SPLIT})
    UNION ALL SELECT 'test', image_id, label FROM images WHERE starts_with(shard, 'test_batch')
), sets AS (
    SELECT split, count(image_id) AS n_images, list(label) AS labels
    FROM (VALUES ('train'), ('validation'), ('test')) AS splits(split) LEFT JOIN members USING (split)
    GROUP BY split
)
SELECT split, n_images, n_images // 32 AS full_batches, (n_images % 32)::INT AS left_over,
    [len([v FOR v IN labels IF v = k]) FOR k IN range(10)] AS class_counts,
    n_images - len([v FOR v IN labels IF v BETWEEN 0 AND 9]) AS n_unlabelled
FROM sets
"""

TEST_SLICES = """
WITH ordered AS (
    SELECT row_number() OVER (ORDER BY shard, shard_pos, image_id) - 1 AS pos,
        image_id, label, pixels, count(*) OVER () // 2 AS middle
    FROM images WHERE starts_with(shard, 'test_batch')
)
SELECT 'first' AS slice_name, * EXCLUDE (middle) FROM ordered WHERE pos < 32
UNION ALL SELECT 'middle', * EXCLUDE (middle) FROM ordered WHERE pos - middle BETWEEN 0 AND 31
"""

BATCH_ASSIGNMENTS = f"""
SELECT image_id,
    CASE WHEN pos < n - n % 32 THEN pos // 32 END AS batch_id,
    CASE WHEN pos < n - n % 32 THEN (pos % 32)::INT END AS slot
FROM ({_TRAINING_IMAGES})
"""
