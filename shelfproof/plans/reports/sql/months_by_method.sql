-- uses: listed_products
SELECT 'corrected' AS method, mois_stock AS months, valo_stock FROM listed_products
UNION ALL SELECT 'legacy', legacy_months, valo_stock FROM listed_products
