-- uses: legacy_catalog_export
SELECT
    product_type,
    count(*) AS row_count,
    count(*) FILTER (taux_marge < 0) AS at_loss,
    min(taux_marge) AS min_margin,
    max(taux_marge) AS max_margin,
    avg(taux_marge) AS mean_margin,
    avg(taux_marge) FILTER (taux_marge > 0) AS mean_positive_margin
FROM legacy_catalog_export
WHERE product_type IS NOT NULL
GROUP BY product_type
