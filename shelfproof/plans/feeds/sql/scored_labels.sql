WITH texts AS (
    SELECT label_id, axe, relevant, lower(concat(title, ' ', summary)) AS text FROM feed_labels
)
SELECT label_id, axe, relevant, text, coalesce(sum(weight), 0)::INT AS score,
    CASE axe WHEN 'dependances' THEN '-inf'::DOUBLE WHEN 'recherche' THEN 6 ELSE 3 END AS needed,
    score >= needed AS kept
FROM texts LEFT JOIN feed_terms ON contains(text, term)
GROUP BY label_id, axe, relevant, text
