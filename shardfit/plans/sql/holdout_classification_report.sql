SELECT
    model_id,
    model_kind,
    count(*) AS examples,
    count(*) FILTER (m > 0 AND label = 1) AS true_pos,
    count(*) FILTER (m > 0 AND label = 0) AS false_pos,
    count(*) FILTER (m <= 0 AND label = 0) AS true_neg,
    count(*) FILTER (m <= 0 AND label = 1) AS false_neg,
    (true_pos + true_neg) / examples AS accuracy,
    avg(CASE model_kind
        WHEN 'svm' THEN greatest(0, 1 - (2 * label - 1) * m)
        ELSE if(m > 700, m, ln(1 + exp(m))) - label * m
    END) AS mean_loss
FROM holdout_margins
WHERE model_kind IN ('logistic', 'svm') AND label IN (0, 1)
GROUP BY model_id, model_kind
