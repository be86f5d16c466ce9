-- uses: graded_versions
WITH
blocked AS (SELECT product_id FROM graded_versions WHERE update_id IS NULL AND tier = 'block'),
attempts AS (FROM graded_versions WHERE update_id IS NOT NULL)
SELECT
    product_id,
    count(update_id) AS updates,
    min(entered_at) FILTER (tier <> 'block') AS first_pass_at,
    CASE
        WHEN updates = 0 THEN 'untouched'
        WHEN last(tier ORDER BY entered_at, update_id) <> 'block' THEN 'released'
        WHEN first_pass_at IS NOT NULL THEN 'relapsed'
        ELSE 'still_failing'
    END AS outcome
FROM blocked LEFT JOIN attempts USING (product_id)
GROUP BY product_id
