-- uses: judged_entries, feed_collect
WITH axes AS (SELECT axe, min(source_id) AS axe_order FROM feed_sources GROUP BY axe)
SELECT run_at, row_number() OVER (PARTITION BY run_at ORDER BY axe_order, rang) AS block_no,
    axe, link,
    '### [' || title || '](' || link || ')' || repeat(chr(10), 2)
    || '*' || source_name || ' · '
    || coalesce(strftime(make_timestamp(epoch_us(entry_date)), '%d/%m/%Y'), 'date inconnue')
    || ' · pertinence ' || score || '*' || chr(10)
    || if(
        len(terms) > 0,
        '*Termes déclencheurs : ' || array_to_string(terms, ', ') || '*' || chr(10),
        ''
    )
    || chr(10) || summary AS markdown
FROM judged_entries
JOIN (SELECT entry_id, rang FROM feed_collect) USING (entry_id)
JOIN axes USING (axe)
