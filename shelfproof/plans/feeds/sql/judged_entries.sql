-- uses: feed_summary_clean, feed_keyword_scores
WITH
entries AS (
    SELECT DISTINCT
        entry_id, run_at, source_id, link, axe, source_name, clean.summary, score, terms,
        coalesce(title, '(sans titre)') AS title,
        coalesce(published_at, updated_at) AS entry_date,
        (entry_date < run_at - INTERVAL 168 HOURS) IS TRUE AS too_old,
        axe <> 'dependances' AND score < if(axe = 'recherche', 6, 3) AS low_score
    FROM feed_entries
    JOIN feed_sources USING (source_id)
    JOIN feed_summary_clean AS clean USING (entry_id)
    JOIN feed_keyword_scores USING (entry_id)
)
SELECT *,
    CASE
        WHEN link IS NULL OR link = '' THEN 'no_link'
        WHEN link IN (SELECT link FROM seen_links) THEN 'already_seen'
        WHEN bool_or(NOT too_old AND NOT low_score) OVER earlier THEN 'already_seen'
        WHEN too_old THEN 'too_old'
        WHEN low_score THEN 'low_score'
        ELSE 'kept'
    END AS outcome
FROM entries
WINDOW earlier AS (
    PARTITION BY link ORDER BY run_at, source_id, entry_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
