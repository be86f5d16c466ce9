SELECT
    sku IS NULL AS no_sku,
    total_sales IS NULL OR isnan(total_sales) AS no_total_sales,
    product_type IS NULL AS no_product_type,
    post_type IS NULL AS no_post_type,
    tax_status IS NULL AS no_tax_status,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM web_posts) AS share
FROM web_posts
GROUP BY no_sku, no_total_sales, no_product_type, no_post_type, no_tax_status
