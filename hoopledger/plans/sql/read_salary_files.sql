WITH
numbered AS (
    SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM salary_files)
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
    FROM numbered
),
headers AS (
    SELECT file_name, fields AS header
    FROM parsed
    WHERE line_no = 1
      AND list_sort([h FOR h IN fields IF h IN ('playerName', 'seasonStartYear', 'salary', 'inflationAdjSalary')])
          = ['inflationAdjSalary', 'playerName', 'salary', 'seasonStartYear']
),
cells AS (
    SELECT
        file_name, line_no,
        CASE WHEN header IS NULL THEN 'bad_header' WHEN len(fields) = len(header) THEN 'ok' ELSE 'malformed'
        END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good,
        nullif(good[list_position(header, 'playerName')], '') AS player_name,
        good[list_position(header, 'seasonStartYear')] AS season,
        translate(good[list_position(header, 'salary')], '$,', '') AS nominal,
        translate(good[list_position(header, 'inflationAdjSalary')], '$,', '') AS adjusted
    FROM parsed LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND line <> ''
)
SELECT
    file_name, line_no, status, player_name,
    TRY_CAST(trunc(season) AS INT) AS season,
    TRY_CAST(trunc(nominal) AS BIGINT) AS salary,
    TRY_CAST(trunc(adjusted) AS BIGINT) AS salary_inflation_adj
FROM (
    SELECT file_name, line_no, status, player_name, TRY_CAST(regexp_extract(
        COLUMNS('season|nominal|adjusted'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DECIMAL(38, 18))
    FROM cells
)
