-- uses: scored_labels
WITH counts AS (
    SELECT coalesce(axe, '(all)') AS axe,
        count(*) FILTER (kept AND relevant) AS tp,
        count(*) FILTER (kept AND NOT relevant) AS fp,
        count(*) FILTER (NOT kept AND relevant) AS fn,
        count(*) FILTER (NOT kept AND NOT relevant) AS tn
    FROM scored_labels
    GROUP BY ROLLUP (scored_labels.axe)
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts
