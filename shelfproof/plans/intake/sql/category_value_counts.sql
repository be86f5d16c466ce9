WITH cells (column_name, category) AS (
    SELECT 'stock_status', stock_status FROM erp_products
    UNION ALL SELECT 'onsale_web', onsale_web::TEXT FROM erp_products
    UNION ALL SELECT 'post_type', post_type FROM web_posts
    UNION ALL SELECT 'product_type', product_type FROM web_posts
    UNION ALL SELECT 'tax_status', tax_status FROM web_posts
)
SELECT column_name, category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS rang
FROM cells
WHERE category IS NOT NULL
GROUP BY column_name, category
