-- uses: listed_products
SELECT
    product_type,
    first(product_type) OVER (
        PARTITION BY lower(trim(product_type, ' ')) ORDER BY count(*) DESC, product_type
    ) AS usual_spelling,
    count(*) AS products,
    coalesce(sum(ca_ht), 0) AS revenue
FROM listed_products
WHERE product_type IS NOT NULL
GROUP BY product_type
QUALIFY product_type <> usual_spelling
