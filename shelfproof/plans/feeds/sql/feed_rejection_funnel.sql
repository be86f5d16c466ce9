-- uses: judged_entries
SELECT source_id, outcome, count(*) AS entries FROM judged_entries GROUP BY ALL
