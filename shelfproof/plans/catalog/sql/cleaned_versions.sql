-- The rows of the ERP extract (without update_id) and each update once, before and after cleaning.
WITH versions AS (
    SELECT * FROM erp_products
    UNION ALL BY NAME
    SELECT DISTINCT * FROM erp_updates
)
SELECT
    update_id,
    entered_at,
    product_id,
    onsale_web,
    CASE WHEN isfinite(v.price) THEN v.price END AS typed_price,
    v.stock_quantity AS typed_quantity,
    v.stock_status AS typed_status,
    abs(typed_price) AS price,
    CASE WHEN typed_quantity < 0 THEN 0 ELSE typed_quantity END AS stock_quantity,
    CASE WHEN typed_quantity <= 0 THEN 'outofstock' ELSE 'instock' END AS stock_status,
    CASE WHEN isfinite(v.purchase_price) THEN v.purchase_price END AS purchase_price
FROM versions AS v
