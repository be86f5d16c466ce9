-- uses: examinable_products
WITH fences AS (
    SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM examinable_products
)
SELECT product_id, price, if(price < fence_low, 'low', 'high') AS side, fence_low, fence_high
FROM examinable_products, fences
WHERE price < fence_low - 1e-9 OR price > fence_high + 1e-9
