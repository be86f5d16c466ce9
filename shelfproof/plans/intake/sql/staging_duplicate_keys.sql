-- uses: staging_type_coercion
SELECT row_id, product_id, count(*) OVER w AS occurrences, min(row_id) OVER w AS first_row_id,
    count(DISTINCT (onsale_web, price, stock_quantity, stock_status, purchase_price)) OVER w > 1
        AS conflicting
FROM staging_type_coercion
WHERE product_id IS NOT NULL
WINDOW w AS (PARTITION BY product_id)
QUALIFY occurrences > 1
