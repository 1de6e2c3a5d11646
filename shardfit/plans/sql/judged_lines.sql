-- The lines of both LIBSVM tables with their verdicts, judged token by token. Indices are as written, from 1.
WITH lines AS (
    SELECT 'classes' AS source, * FROM libsvm_lines
    UNION ALL
    SELECT 'targets' AS source, * FROM libsvm_regression_lines
),
split AS (
    SELECT
        *,
        trim(coalesce(line_text, ''), ' ' || chr(9) || chr(13) || chr(10)) AS body,
        regexp_split_to_array(body, ' +') AS tokens
    FROM lines
),
parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(tokens[1], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS raw_label,
        list_transform(tokens[2:], lambda t: try_cast(split_part(t, ':', 1) AS DOUBLE)) AS indices,
        list_transform(tokens[2:], lambda t: try_cast(
            regexp_extract(t, '^[0-9]+:([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 1) AS DOUBLE
        )) AS vals
    FROM split
)
SELECT
    source, line_id, file_id, raw_label, indices, vals,
    CASE
        WHEN body = '' OR starts_with(body, '#') THEN 'skipped'
        WHEN isfinite(raw_label) IS NOT TRUE THEN 'bad_label'
        WHEN len(list_filter(vals, lambda v: isfinite(v))) < len(vals) THEN 'bad_pair'
        WHEN len(list_filter(indices, lambda i, k: i <= 2147483647 AND i > if(k = 1, 0, indices[k - 1]))) < len(indices)
            THEN 'bad_index'
        ELSE 'example'
    END AS verdict
FROM parsed
