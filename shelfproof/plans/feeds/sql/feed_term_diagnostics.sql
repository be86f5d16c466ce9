-- uses: scored_labels
SELECT term_id, term, weight,
    count(label_id) AS matches,
    count(*) FILTER (relevant) AS relevant_matches,
    count(*) FILTER (kept <> relevant AND (score - weight >= needed) = relevant)
        AS fixed_if_dropped,
    count(*) FILTER (kept = relevant AND (score - weight >= needed) <> relevant)
        AS broken_if_dropped
FROM feed_terms LEFT JOIN scored_labels ON contains(text, term)
GROUP BY term_id, term, weight
