-- uses: join_sides
WITH
lefts AS (FROM join_sides WHERE side = 'left'),
rights AS (FROM join_sides WHERE side = 'right'),
joined AS (SELECT join_name FROM lefts LEFT JOIN rights USING (join_name, key)),
repeated AS (
    SELECT join_name, side FROM join_sides WHERE key IS NOT NULL
    GROUP BY join_name, side, key HAVING count(*) > 1
),
counted AS (
    SELECT
        j.name AS join_name,
        (SELECT count(*) FROM lefts AS t WHERE t.join_name = j.name) AS left_rows,
        (SELECT count(*) FROM repeated AS t WHERE t.join_name = j.name AND side = 'left')
            AS left_repeated,
        (SELECT count(*) FROM repeated AS t WHERE t.join_name = j.name AND side = 'right')
            AS right_repeated,
        (SELECT count(*) FROM joined AS t WHERE t.join_name = j.name) AS joined_rows
    FROM (VALUES ('erp_links'), ('links_products'), ('links_all_posts')) AS j (name)
)
SELECT *,
    if(left_repeated > 0, 'many', 'one') || '_to_' || if(right_repeated > 0, 'many', 'one')
        AS relation,
    right_repeated = 0 AND (join_name <> 'erp_links' OR left_repeated = 0) AS holds
FROM counted
