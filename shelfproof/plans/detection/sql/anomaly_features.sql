-- uses: examinable_products
WITH
measures AS (
    SELECT product_id,
        ln(greatest(price, 0.01e0)) AS log_price,
        ln(greatest(purchase_price, 0.01e0)) AS log_purchase,
        price / purchase_price AS ratio,
        ln(1 + greatest(coalesce(total_sales, 0), 0)) AS log_sales
    FROM examinable_products
),
scaled AS (
    SELECT product_id, name,
        CASE WHEN min(x) OVER w < max(x) OVER w THEN (x - avg(x) OVER w) / stddev_pop(x) OVER w
            ELSE 0
        END AS z
    FROM measures UNPIVOT (x FOR name IN (log_price, log_purchase, ratio, log_sales))
    WINDOW w AS (PARTITION BY name)
)
SELECT * FROM scaled PIVOT (max(z) FOR name IN ('log_price', 'log_purchase', 'ratio', 'log_sales'))
