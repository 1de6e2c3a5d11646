SELECT
    line_id, file_id, raw_label, (raw_label > 0)::DOUBLE AS label,
    list_transform(indices, lambda i: (i - 1)::INTEGER) AS indices, vals
FROM judged_lines
WHERE source = 'classes' AND verdict = 'example'
