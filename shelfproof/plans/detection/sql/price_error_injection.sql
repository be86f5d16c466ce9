-- uses: altered_prices
SELECT seed, product_id, error_type, true_price AS avant, price AS apres
FROM altered_prices
WHERE error_type IS NOT NULL
