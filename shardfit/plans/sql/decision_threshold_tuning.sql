-- A cut just below a margin predicts positive all rows from the highest margin down to that one.
WITH ties AS (
    SELECT model_id, m, sum(label) AS positives, count(*) AS examples
    FROM point_margins
    WHERE model_kind IN ('logistic', 'svm') AND label IN (0, 1)
    GROUP BY model_id, m
), cuts AS (
    SELECT
        model_id,
        coalesce((m + lead(m) OVER falling) / 2, m - 1) AS threshold,
        2 * sum(positives) OVER falling
            / (sum(examples) OVER falling + sum(positives) OVER (PARTITION BY model_id)) AS train_f1
    FROM ties
    WINDOW falling AS (PARTITION BY model_id ORDER BY m DESC)
), best AS (
    SELECT * FROM cuts
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY train_f1 DESC, threshold DESC) = 1
), effects AS (
    SELECT
        model_id,
        2 * sum(label * (m > threshold)::INT) / greatest(sum(label + (m > threshold)::INT), 1) AS holdout_f1,
        2 * sum(label * (m > 0)::INT) / greatest(sum(label + (m > 0)::INT), 1) AS default_holdout_f1
    FROM holdout_margins JOIN best USING (model_id)
    WHERE label IN (0, 1)
    GROUP BY model_id
)
SELECT * FROM best LEFT JOIN effects USING (model_id)
