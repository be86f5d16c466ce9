-- uses: feed_collect
-- When all entries have landed before the run, each link is reported for its earliest entry.
SELECT link, entry_id, run_at, score FROM feed_collect
