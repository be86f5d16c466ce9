-- uses: legacy_catalog_export
SELECT product_id, sku, price, purchase_price, total_sales, taux_marge
FROM legacy_catalog_export
WHERE taux_marge < 0
