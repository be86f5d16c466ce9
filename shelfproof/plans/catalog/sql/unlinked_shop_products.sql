-- uses: web_products_clean
SELECT DISTINCT
    sku,
    if(conflicting, NULL, total_sales) AS total_sales,
    if(conflicting, NULL, product_type) AS product_type,
    conflicting,
    (SELECT count(*) FROM web_links WHERE id_web = sku) AS stale_links
FROM web_products_clean
WHERE NOT EXISTS (FROM web_links JOIN erp_products USING (product_id) WHERE id_web = sku)
