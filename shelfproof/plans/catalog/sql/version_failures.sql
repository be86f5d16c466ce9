-- uses: enriched_versions
SELECT update_id, product_id, column_name,
    if(failure_case IS NULL, 'not_null', 'range') AS check_name, failure_case
FROM enriched_versions
UNPIVOT INCLUDE NULLS (failure_case FOR column_name IN (
    price, purchase_price, stock_quantity, total_sales, prix_ht, ca_ht,
    taux_marque, taux_marge, mois_stock, valo_stock
))
WHERE CASE
    WHEN failure_case IS NULL THEN column_name NOT IN ('total_sales', 'ca_ht', 'mois_stock')
    WHEN column_name IN ('price', 'purchase_price', 'prix_ht') THEN failure_case <= 0
    WHEN column_name = 'taux_marque' THEN abs(failure_case) > 100
    WHEN column_name = 'taux_marge' THEN failure_case < -100
    WHEN column_name = 'mois_stock' THEN failure_case > 60
    ELSE failure_case < 0
END
