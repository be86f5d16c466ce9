-- uses: examinable_products
WITH scored AS (
    SELECT product_id, price, ln(greatest(price, 0.01e0)) AS x,
        CASE WHEN min(price) OVER () < max(price) OVER ()
            THEN (price - avg(price) OVER ()) / stddev_samp(price) OVER ()
        END AS z,
        CASE WHEN min(x) OVER () < max(x) OVER ()
            THEN (x - avg(x) OVER ()) / stddev_samp(x) OVER ()
        END AS z_log
    FROM examinable_products
)
SELECT product_id, price, z, z_log, (abs(z) > 3) IS TRUE AS by_z, (abs(z_log) > 3) IS TRUE AS by_log
FROM scored
WHERE by_z OR by_log
