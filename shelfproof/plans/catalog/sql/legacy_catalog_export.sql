-- uses: erp_clean, product_posts
SELECT
    product_id, sku, price, stock_quantity, purchase_price, total_sales, product_type, tax_status,
    CASE WHEN min(price) OVER () < max(price) OVER ()
        THEN (price - avg(price) OVER ()) / stddev_samp(price) OVER ()
    END AS price_zscore,
    price * total_sales AS ca_par_article,
    CASE WHEN stock_quantity > 0 AND total_sales = 0 THEN 0
        ELSE stock_quantity / nullif(total_sales / 12, 0)
    END AS mois_stock,
    stock_quantity * purchase_price AS valo_stock,
    price / 1.2e0 AS prix_ht,
    (price - purchase_price) / nullif(price, 0) * 100 AS taux_marge
FROM erp_clean
LEFT JOIN web_links USING (product_id)
LEFT JOIN product_posts ON sku = id_web
