-- uses: listed_products
WITH
cells AS (
    SELECT
        product_id,
        unnest(range(7)) AS place,
        unnest([
            'prix_ht', 'purchase_price', 'stock_quantity', 'total_sales',
            'taux_marque', 'ca_ht', 'valo_stock'
        ]) AS name,
        unnest([
            prix_ht, purchase_price, stock_quantity, total_sales, taux_marque, ca_ht, valo_stock
        ]) AS x
    FROM (
        FROM listed_products
        WHERE taux_marque IS NOT NULL AND ca_ht IS NOT NULL AND valo_stock IS NOT NULL
        UNION ALL BY NAME SELECT NULL AS product_id
    )
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY place ORDER BY x)
        + (count(*) OVER (PARTITION BY place, x) - 1) / 2 + 0 * x AS mean_rank
    FROM cells
)
SELECT a.place AS place_a, b.place AS place_b, a.name AS var_a, b.name AS var_b, count(a.x) AS n,
    min(a.x) < max(a.x) AND min(b.x) < max(b.x) AS both_vary,
    CASE WHEN both_vary THEN corr(a.x, b.x) END AS pearson,
    CASE WHEN both_vary THEN corr(a.mean_rank, b.mean_rank) END AS spearman
FROM ranked AS a
JOIN ranked AS b ON a.product_id IS NOT DISTINCT FROM b.product_id AND a.place < b.place
GROUP BY a.place, b.place, a.name, b.name
