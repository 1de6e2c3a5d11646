-- By the Mann-Whitney rank sum, in which tied margins share their mean rank.
WITH ranked AS (
    SELECT
        model_id,
        label,
        rank() OVER (PARTITION BY model_id ORDER BY m) + (count(*) OVER (PARTITION BY model_id, m) - 1) / 2 AS mean_rank
    FROM holdout_margins
    WHERE model_kind IN ('logistic', 'svm') AND label IN (0, 1)
)
SELECT
    model_id,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_id
