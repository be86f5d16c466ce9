-- uses: altered_prices
WITH trials AS (
    SELECT ratio_min::DOUBLE AS ratio_min, ratio_max::DOUBLE AS ratio_max,
        error_type IS NOT NULL AS altered,
        price / purchase_price <= ratio_min OR price / purchase_price > ratio_max AS flagged
    FROM unnest([0.95, 1, 1.05, 1.1, 1.2, 1.3]) AS minima (ratio_min)
    JOIN unnest([2, 2.5, 3, 3.5, 4]) AS maxima (ratio_max) ON true
    LEFT JOIN altered_prices ON true
)
SELECT ratio_min, ratio_max,
    count(*) FILTER (flagged AND altered) AS tp,
    count(*) FILTER (flagged AND NOT altered) AS fp,
    count(*) FILTER (NOT flagged AND altered) AS fn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall
FROM trials
GROUP BY ratio_min, ratio_max
