"""DuckDB reference queries used by the tests to verify the CSV ingestion jobs."""

CSV_LINE_STATUS = r"""
SELECT *, CASE
    WHEN line_no = 1 THEN 'header'
    WHEN line_text IS NULL OR trim(line_text, ' ' || chr(13)) = '' THEN 'blank'
    WHEN len(fields) <> 785 THEN 'wrong_width'
    WHEN regexp_full_match(fields[1], '[0-9]')
         AND list_bool_and([regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') FOR f IN fields])
        THEN 'valid'
    ELSE 'bad_value' END AS status
FROM (
    SELECT *, [trim(f, ' ' || chr(13)) FOR f IN string_split(line_text, ',')] AS fields
    FROM csv_lines
)
"""

VALID_CSV_LINES = f"""
SELECT line_id, file_name, line_no, fields[1]::INT AS label, fields[2:] AS numbers
FROM ({CSV_LINE_STATUS}) WHERE status = 'valid'
"""

CSV_EXAMPLES = f"""
SELECT line_id, file_name, line_no, label, numbers::FLOAT[] AS features FROM ({VALID_CSV_LINES})
"""

CSV_FILE_AUDIT = f"""
SELECT file_name,
    count(*) FILTER (status <> 'header') AS n_lines,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(*) FILTER (status = 'valid') AS n_valid,
    min(line_no) FILTER (status NOT IN ('header', 'valid')) AS first_bad_line
FROM ({CSV_LINE_STATUS}) GROUP BY file_name
"""
