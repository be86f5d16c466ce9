-- uses: cleaned_versions, web_products_clean
SELECT
    update_id, entered_at, product_id, onsale_web, price, stock_quantity, stock_status,
    purchase_price, id_web, sku, total_sales, product_type,
    price / 1.2e0 AS prix_ht,
    prix_ht * total_sales AS ca_ht,
    (prix_ht - purchase_price) / nullif(prix_ht, 0) * 100 AS taux_marque,
    (prix_ht - purchase_price) / nullif(purchase_price, 0) * 100 AS taux_marge,
    stock_quantity / nullif(total_sales, 0) AS mois_stock,
    stock_quantity * purchase_price AS valo_stock,
    CASE
        WHEN price IS NULL OR purchase_price IS NULL THEN false
        WHEN purchase_price = 0 THEN price > 0
        ELSE prix_ht / purchase_price <= 1.05e0 OR prix_ht / purchase_price > 3
    END AS prix_suspect
FROM cleaned_versions
LEFT JOIN web_links USING (product_id)
LEFT JOIN (FROM web_products_clean WHERE NOT conflicting) ON sku = id_web
