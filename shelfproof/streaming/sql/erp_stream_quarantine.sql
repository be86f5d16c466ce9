-- uses: graded_versions
SELECT update_id, product_id, tier, failed_columns FROM graded_versions WHERE update_id IS NOT NULL
