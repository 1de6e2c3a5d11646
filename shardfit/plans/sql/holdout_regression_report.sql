SELECT
    model_id,
    model_kind,
    count(*) AS examples,
    sqrt(avg(pow(m - response, 2))) AS rmse,
    avg(abs(m - response)) AS mae,
    if(count(DISTINCT response) > 1, 1 - avg(pow(m - response, 2)) / var_pop(response), NULL) AS r2
FROM holdout_margins
WHERE model_kind IN ('linear', 'lasso', 'ridge') AND isfinite(response)
GROUP BY model_id, model_kind
