WITH
posts AS (SELECT * REPLACE (nullif(total_sales, 'NaN') AS total_sales) FROM web_posts),
products AS (
    SELECT * REPLACE (
        nullif(price, 'NaN') AS price, nullif(purchase_price, 'NaN') AS purchase_price
    )
    FROM erp_products
),
counted (table_name, column_name, counts) AS (
    SELECT 'erp_products', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products
    ) ON *)
    UNION ALL
    SELECT 'web_links', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM web_links
    ) ON *)
    UNION ALL
    SELECT 'web_posts', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM posts
    ) ON *)
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count, row_count - distinct_count - sign(null_count) AS duplicate_count
FROM counted
