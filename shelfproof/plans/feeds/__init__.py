"""Feed monitoring: score entries, select the new and relevant ones, and write digests."""
