-- uses: listed_products
SELECT 'linear' AS basis, prix_ht AS x FROM listed_products WHERE prix_ht IS NOT NULL
UNION ALL SELECT 'log', ln(prix_ht) FROM listed_products WHERE prix_ht > 0
