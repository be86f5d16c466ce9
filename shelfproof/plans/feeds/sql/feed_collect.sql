-- uses: judged_entries
SELECT link, entry_id, run_at,
    row_number() OVER (
        PARTITION BY run_at ORDER BY score DESC, entry_date NULLS FIRST, source_id, entry_id
    ) AS rang,
    source_id, axe, title, entry_date, score
FROM judged_entries
WHERE outcome = 'kept'
