SELECT DISTINCT row_id, m AS margin, 1 / (1 + exp(-m)) AS probability, (m > 0)::DOUBLE AS prediction
FROM sparse_entries
