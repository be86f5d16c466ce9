-- uses: legacy_catalog_export
WITH
amounts AS (
    SELECT 'revenue' AS measure, ca_par_article AS amount FROM legacy_catalog_export
    UNION ALL SELECT 'units', total_sales FROM legacy_catalog_export
),
best AS (
    SELECT measure, sum(amount) OVER so_far AS reached,
        sum(amount) OVER (PARTITION BY measure) AS total
    FROM amounts
    WHERE amount > 0
    WINDOW so_far AS (PARTITION BY measure ORDER BY amount DESC ROWS UNBOUNDED PRECEDING)
    QUALIFY row_number() OVER so_far <= 20
),
judged AS (SELECT *, reached / max(reached) OVER (PARTITION BY measure) <= 0.8 AS counted FROM best)
SELECT measure, count(*) FILTER (counted) AS articles,
    articles / nullif(count(reached), 0) AS share_of_top,
    max(reached / total) FILTER (counted) AS true_share
FROM (VALUES ('revenue'), ('units')) AS measures (measure)
LEFT JOIN judged USING (measure)
GROUP BY measure
