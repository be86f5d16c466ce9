-- uses: product_posts
WITH
codes AS (
    SELECT *, regexp_replace(lower(trim(code, ' ')), '^0*([0-9]+)(\.0+)?$', '\1') AS tidy_code
    FROM (
        SELECT DISTINCT NULL AS product_id, sku AS code FROM product_posts
        UNION ALL
        SELECT product_id, id_web FROM web_links ANTI JOIN product_posts ON sku = id_web
    )
)
SELECT link.product_id, link.code AS id_web, min(sku.code) AS suggested_sku
FROM codes AS link
JOIN codes AS sku USING (tidy_code)
WHERE link.product_id IS NOT NULL AND sku.product_id IS NULL AND tidy_code <> ''
GROUP BY link.product_id, link.code
HAVING count(*) = 1
