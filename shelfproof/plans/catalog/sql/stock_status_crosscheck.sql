SELECT
    stock_status,
    CASE WHEN stock_quantity <= 0 THEN 'outofstock' ELSE 'instock' END AS derived_status,
    count(*) AS products,
    stock_status IS NOT DISTINCT FROM derived_status AS agrees
FROM erp_products
GROUP BY stock_status, derived_status
