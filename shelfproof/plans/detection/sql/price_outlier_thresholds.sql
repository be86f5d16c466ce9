-- uses: erp_clean
WITH figures AS (
    SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std,
        quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
        q3 + 1.5 * (q3 - q1) AS fence_high
    FROM erp_clean
)
SELECT n, mean, std,
    count(*) FILTER (std > 0 AND price > mean + 3 * std) AS z_outliers,
    min(price) FILTER (std > 0 AND price > mean + 3 * std) AS z_min_price,
    fence_high,
    count(*) FILTER (price > fence_high + 1e-9) AS fence_outliers,
    fence_outliers / nullif(n, 0) AS fence_share
FROM figures LEFT JOIN erp_clean ON true
GROUP BY n, mean, std, fence_high
