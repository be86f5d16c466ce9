-- uses: cleaned_versions
SELECT product_id, onsale_web, price, stock_quantity, stock_status, purchase_price,
    ((typed_price < 0) IS TRUE)::INT
    + ((typed_quantity < 0) IS TRUE)::INT
    + (typed_status IS DISTINCT FROM stock_status)::INT AS corrections
FROM cleaned_versions
WHERE update_id IS NULL
