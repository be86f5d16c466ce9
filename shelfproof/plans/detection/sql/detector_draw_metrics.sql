-- uses: altered_prices
WITH
verdicts AS (
    SELECT seed, error_type IS NOT NULL AS altered,
        ln(greatest(price, 0.01e0)) AS x,
        quantile_cont(price, 0.25) OVER w AS q1,
        quantile_cont(price, 0.75) OVER w AS q3,
        abs(price - avg(price) OVER w) / nullif(stddev_samp(price) OVER w, 0) > 3 AS zscore,
        abs(x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0) > 3 AS zscore_log,
        price NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS iqr,
        price / purchase_price <= 1.05e0 OR price / purchase_price > 3 AS ratio_rule
    FROM altered_prices
    WINDOW w AS (PARTITION BY seed)
),
flags AS (
    FROM verdicts
    UNPIVOT INCLUDE NULLS (flagged FOR method IN (zscore, zscore_log, iqr, ratio_rule))
),
trials AS (
    SELECT seed::INT AS seed, unnest(['zscore', 'zscore_log', 'iqr', 'ratio_rule']) AS method
    FROM range(20) AS seeds (seed)
)
SELECT seed, method,
    count(*) FILTER (flagged) AS detected,
    count(*) FILTER (flagged AND altered) AS tp,
    detected - tp AS fp,
    count(*) FILTER (altered) - tp AS fn,
    round_even(1000 * tp / greatest(detected, 1), 0) / 1000 AS precision,
    round_even(1000 * tp / greatest(tp + fn, 1), 0) / 1000 AS recall,
    round_even(2000 * tp / greatest(2 * tp + fp + fn, 1), 0) / 1000 AS f1
FROM trials LEFT JOIN flags USING (seed, method)
GROUP BY seed, method
