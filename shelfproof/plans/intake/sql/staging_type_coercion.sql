-- uses: staging_cells
SELECT
    row_id,
    max(whole_number) FILTER (column_name = 'product_id') AS product_id,
    (max(whole_number) FILTER (column_name = 'onsale_web'))::INT AS onsale_web,
    max(real_number) FILTER (column_name = 'price') AS price,
    (max(whole_number) FILTER (column_name = 'stock_quantity'))::INT AS stock_quantity,
    stock_status,
    max(real_number) FILTER (column_name = 'purchase_price') AS purchase_price,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (failed), '') AS failed_columns
FROM staging_cells
GROUP BY row_id, stock_status
