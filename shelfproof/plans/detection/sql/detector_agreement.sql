-- uses: examinable_products, price_zscore_outliers, price_iqr_outliers
SELECT
    p.price / purchase_price <= 1.05e0 OR p.price / purchase_price > 3 AS by_rule,
    z.by_z IS TRUE AS by_z,
    z.by_log IS TRUE AS by_log,
    side IS NOT NULL AS by_fences,
    count(*) AS products,
    avg(p.price) AS mean_price
FROM examinable_products AS p
LEFT JOIN price_zscore_outliers AS z USING (product_id)
LEFT JOIN price_iqr_outliers USING (product_id)
GROUP BY ALL
