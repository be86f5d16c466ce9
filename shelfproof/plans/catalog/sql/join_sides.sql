SELECT 'erp_links' AS join_name, 'left' AS side, product_id::TEXT AS key FROM erp_products
UNION ALL SELECT 'erp_links', 'right', product_id::TEXT FROM web_links
UNION ALL SELECT 'links_products', 'left', id_web FROM web_links
UNION ALL SELECT 'links_products', 'right', sku FROM web_posts WHERE post_type = 'product'
UNION ALL SELECT 'links_all_posts', 'left', id_web FROM web_links
UNION ALL SELECT 'links_all_posts', 'right', sku FROM web_posts
