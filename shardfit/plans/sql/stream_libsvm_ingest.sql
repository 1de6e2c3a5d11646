SELECT
    file_id,
    count(*) FILTER (verdict = 'example') AS examples,
    count(*) FILTER (verdict LIKE 'bad%') AS malformed,
    coalesce(sum(len(indices)) FILTER (verdict = 'example'), 0)::BIGINT AS entries,
    coalesce(max(indices[-1]) FILTER (verdict = 'example'), 0)::INTEGER AS dimension,
    min(raw_label) FILTER (verdict = 'example') AS min_label,
    max(raw_label) FILTER (verdict = 'example') AS max_label
FROM judged_lines
WHERE source = 'targets'
GROUP BY file_id
