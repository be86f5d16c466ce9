-- uses: catalog_build, web_products_clean
SELECT product_id, id_web, onsale_web,
    CASE
        WHEN product_id NOT IN (SELECT product_id FROM web_links) THEN 'no_link_row'
        WHEN id_web IS NULL THEN 'no_id_web'
        WHEN id_web IN (SELECT sku FROM web_products_clean WHERE conflicting) THEN 'conflicting_sku'
        ELSE 'no_web_product'
    END AS reason,
    valo_stock
FROM catalog_build
WHERE sku IS NULL
