SELECT
    model_id,
    date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS hour_start,
    count(*) AS examples,
    count(*) FILTER ((m > 0) <> (label = 1)) AS errors,
    avg(if(m > 700, m, ln(1 + exp(m))) - label * m) AS mean_loss
FROM point_margins
WHERE model_kind = 'logistic' AND label IN (0, 1) AND observed_at IS NOT NULL
GROUP BY model_id, hour_start
