SELECT
    sku,
    count(*) AS posts,
    count(*) FILTER (post_type = 'product') AS product_posts,
    count(*) FILTER (post_type = 'attachment') AS attachments,
    (SELECT count(*) FROM web_links WHERE id_web = sku) AS linked_products,
    regexp_full_match(sku, '[0-9]+') AS well_formed
FROM web_posts
WHERE sku IS NOT NULL
GROUP BY sku
