-- uses: feed_collect
SELECT link, first_seen_at, false AS is_new FROM seen_links
UNION ALL SELECT link, run_at, true FROM feed_collect
ORDER BY first_seen_at DESC, link DESC
LIMIT 5000
