-- uses: listed_products
WITH
ages AS (
    SELECT sku, greatest(
        date_diff('month', make_timestamp(epoch_us(min(post_date))), TIMESTAMP '2025-10-31') + 1, 1
    ) AS age
    FROM web_posts WHERE post_type = 'product' GROUP BY sku
),
negative AS (FROM erp_products WHERE isfinite(price) AND price < 0),
cases AS (
    SELECT 'stated' AS scenario, 1 AS covered, * FROM listed_products
    UNION ALL SELECT 'negative_prices_excluded', 1, *
    FROM listed_products ANTI JOIN negative USING (product_id)
    UNION ALL SELECT 'lifetime_sales', age, listed_products.*
    FROM listed_products JOIN ages USING (sku)
),
rotations AS (SELECT *, stock_quantity / nullif(total_sales / covered, 0) AS months FROM cases)
SELECT scenario, count(covered) AS products,
    coalesce(sum(ca_ht / covered), 0) AS monthly_revenue,
    avg(taux_marque) AS mean_markup,
    median(months) AS median_months,
    count(*) FILTER (months > 12) AS overstock_products,
    coalesce(sum(valo_stock) FILTER (months > 12), 0) AS overstock_value,
    count(*) FILTER (months > 60) AS over_60_months
FROM unnest(['stated', 'negative_prices_excluded', 'lifetime_sales']) AS names (scenario)
LEFT JOIN rotations USING (scenario)
GROUP BY scenario
