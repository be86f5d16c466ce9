-- uses: feed_summary_clean
WITH texts AS (
    SELECT DISTINCT entry_id, lower(coalesce(title, '(sans titre)') || ' ' || clean.summary) AS text
    FROM feed_entries JOIN feed_summary_clean AS clean USING (entry_id)
)
SELECT entry_id, coalesce(sum(weight), 0)::INT AS score,
    coalesce(list(term ORDER BY term_id) FILTER (weight > 0), []) AS terms
FROM texts LEFT JOIN feed_terms ON contains(text, term)
GROUP BY entry_id
