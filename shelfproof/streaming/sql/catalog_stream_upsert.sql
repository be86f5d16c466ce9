-- uses: enriched_versions
SELECT product_id, update_id AS last_update_id, * EXCLUDE (product_id, update_id, entered_at)
FROM enriched_versions
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY entered_at DESC NULLS LAST, update_id DESC
) = 1
