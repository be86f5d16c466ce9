-- uses: listed_products
WITH amounts AS (
    SELECT 'revenue' AS measure, product_id, sku, ca_ht AS amount FROM listed_products
    UNION ALL SELECT 'units', product_id, sku, total_sales FROM listed_products
)
SELECT *,
    row_number() OVER so_far AS rang,
    sum(amount) OVER so_far AS reached,
    sum(amount) OVER (PARTITION BY measure) AS total,
    count(*) OVER (PARTITION BY measure) AS sold
FROM amounts
WHERE amount > 0
WINDOW so_far AS (PARTITION BY measure ORDER BY amount DESC, product_id)
