-- uses: product_posts
SELECT sku, total_sales, product_type, count(*) AS posts,
    count(*) OVER (PARTITION BY sku) > 1 AS conflicting
FROM product_posts
GROUP BY sku, total_sales, product_type
