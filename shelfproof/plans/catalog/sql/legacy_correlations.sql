-- uses: legacy_catalog_export
WITH pairs AS (
    SELECT
        unnest(['stock_quantity', 'stock_quantity', 'total_sales']) AS var_a,
        unnest(['total_sales', 'price', 'price']) AS var_b,
        unnest([stock_quantity, stock_quantity, total_sales]) AS a,
        unnest([total_sales, price, price]) AS b
    FROM (FROM legacy_catalog_export UNION ALL BY NAME SELECT NULL AS product_id)
)
SELECT var_a, var_b, count(a + b) AS n,
    CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a)
        THEN corr(a, b)
    END AS pearson
FROM pairs
GROUP BY var_a, var_b
