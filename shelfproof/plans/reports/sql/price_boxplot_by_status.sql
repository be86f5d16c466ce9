-- uses: erp_clean
WITH placed AS (
    SELECT stock_status, price,
        quantile_cont(price, 0.25) OVER status AS q1,
        quantile_cont(price, 0.75) OVER status AS q3,
        price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM erp_clean
    WHERE price IS NOT NULL
    WINDOW status AS (PARTITION BY stock_status)
)
SELECT stock_status, count(*) AS n, q1, median(price) AS median, q3,
    min(price) FILTER (inside) AS whisker_low, max(price) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM placed
GROUP BY ALL
