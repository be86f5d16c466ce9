WITH cleaned AS (
    SELECT DISTINCT entry_id,
        regexp_replace(coalesce(summary, ''), '<[^>]+>', ' ', 'g') AS untagged,
        trim(regexp_replace(untagged, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS plain
    FROM feed_entries
)
SELECT entry_id, if(length(plain) > 400, left(plain, 400) || '…', plain) AS summary,
    length(plain) > 400 AS truncated
FROM cleaned
