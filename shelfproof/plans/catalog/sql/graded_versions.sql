-- uses: enriched_versions, version_failures
WITH failing AS (
    SELECT update_id, product_id, string_agg(column_name, ',' ORDER BY column_name) AS failed
    FROM version_failures
    GROUP BY ALL
)
SELECT v.*, coalesce(failed, '') AS failed_columns,
    CASE WHEN failed IS NOT NULL THEN 'block' WHEN prix_suspect THEN 'alert' ELSE 'ok' END AS tier
FROM enriched_versions AS v
LEFT JOIN failing AS f
    ON v.product_id = f.product_id AND v.update_id IS NOT DISTINCT FROM f.update_id
