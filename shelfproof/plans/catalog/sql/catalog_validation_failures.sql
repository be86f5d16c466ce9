-- uses: version_failures
SELECT * EXCLUDE (update_id) FROM version_failures WHERE update_id IS NULL
