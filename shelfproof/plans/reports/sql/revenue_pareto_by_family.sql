-- uses: listed_products
WITH ranked AS (
    SELECT product_id, product_type, row_number() OVER so_far AS rang, ca_ht,
        sum(ca_ht) OVER so_far / sum(ca_ht) OVER whole AS part_cumulee,
        row_number() OVER so_far / count(*) OVER whole AS part_articles
    FROM listed_products
    WHERE ca_ht > 0 AND product_type IS NOT NULL
    WINDOW
        whole AS (PARTITION BY product_type),
        so_far AS (PARTITION BY product_type ORDER BY ca_ht DESC, product_id)
)
SELECT *,
    lag(part_cumulee, 1, 0) OVER (PARTITION BY product_type ORDER BY rang) < 0.8e0 - 1e-12
        AS in_core
FROM ranked
