-- uses: catalog_build
SELECT *,
    stock_quantity / nullif(total_sales / 12, 0) AS legacy_months,
    (price - purchase_price) / nullif(price, 0) * 100 AS taxed_markup
FROM catalog_build
WHERE sku IS NOT NULL
