-- uses: scored_labels
WITH thresholds AS (SELECT DISTINCT axe, score AS threshold FROM scored_labels)
SELECT axe, threshold,
    count(*) FILTER (score >= threshold) AS kept,
    count(*) FILTER (score >= threshold AND relevant) AS tp,
    tp / count(*) FILTER (score >= threshold) AS precision,
    tp / greatest(count(*) FILTER (relevant), 1) AS recall
FROM thresholds JOIN scored_labels USING (axe)
GROUP BY axe, threshold
