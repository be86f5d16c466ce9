-- uses: listed_products
SELECT product_id, price, purchase_price, total_sales
FROM listed_products
WHERE price IS NOT NULL AND purchase_price > 0
