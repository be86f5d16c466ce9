-- uses: join_sides
SELECT join_name, side, key, count(*) AS occurrences
FROM join_sides
WHERE key IS NOT NULL AND (side = 'right' OR join_name = 'erp_links')
GROUP BY ALL
HAVING count(*) > 1
