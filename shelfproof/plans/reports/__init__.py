"""Revenue, margin, stock and price reports. Each takes a newly built or persisted catalog."""
