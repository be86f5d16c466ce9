-- uses: feed_summary_clean
WITH
texts AS (
    SELECT DISTINCT entry_id, axe,
        coalesce(title, '(sans titre)') || ' ' AS heading,
        regexp_replace(raw.summary, '<[^>]+>', ' ', 'g') AS untagged,
        lower(heading || clean.summary) AS cut,
        lower(heading || trim(regexp_replace(untagged, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '))
            AS whole
    FROM feed_entries AS raw
    JOIN feed_summary_clean AS clean USING (entry_id)
    JOIN feed_sources USING (source_id)
),
scores AS (
    SELECT entry_id, axe,
        list(term ORDER BY term_id) FILTER (contains(whole, term) AND NOT contains(cut, term))
            AS hidden_terms,
        coalesce(sum(weight) FILTER (contains(cut, term)), 0)::INT AS score_cut,
        coalesce(sum(weight) FILTER (contains(whole, term)), 0)::INT AS score_whole,
        CASE axe WHEN 'dependances' THEN NULL WHEN 'recherche' THEN 6 ELSE 3 END AS needed
    FROM texts JOIN feed_terms ON contains(whole, term) OR contains(cut, term)
    GROUP BY entry_id, axe
)
SELECT * EXCLUDE (needed),
    CASE
        WHEN score_whole >= needed AND score_cut < needed THEN 'lost'
        WHEN score_cut >= needed AND score_whole < needed THEN 'let_in'
        ELSE 'none'
    END AS effect
FROM scores
WHERE hidden_terms IS NOT NULL
