SELECT 'erp_products' AS table_name, count(*) AS row_count, 6 AS column_count FROM erp_products
UNION ALL SELECT 'web_links', count(*), 2 FROM web_links
UNION ALL SELECT 'web_posts', count(*), 8 FROM web_posts
