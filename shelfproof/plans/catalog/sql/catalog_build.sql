-- uses: enriched_versions
SELECT * EXCLUDE (update_id, entered_at) FROM enriched_versions WHERE update_id IS NULL
