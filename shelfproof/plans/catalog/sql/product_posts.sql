SELECT sku, CASE WHEN isfinite(total_sales) THEN total_sales END AS total_sales,
    product_type, tax_status
FROM web_posts
WHERE post_type = 'product' AND sku IS NOT NULL
