-- uses: listed_products
SELECT
    sku,
    count(*) AS products,
    max(total_sales) AS total_sales,
    coalesce(sum(ca_ht), 0) AS counted_revenue,
    counted_revenue - coalesce(max(ca_ht), 0) AS excess_revenue
FROM listed_products
GROUP BY sku
HAVING products > 1
