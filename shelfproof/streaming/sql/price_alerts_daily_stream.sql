-- uses: enriched_versions
SELECT
    make_timestamp(epoch_us(entered_at))::DATE AS entry_day,
    count(*) AS updates,
    count(*) FILTER (prix_suspect) AS suspects,
    count(DISTINCT product_id) FILTER (prix_suspect) AS suspect_products,
    suspects / updates AS suspect_rate
FROM enriched_versions
WHERE update_id IS NOT NULL
GROUP BY entry_day
