"""Generic DataFrame operators with no product- or feed-specific logic."""
