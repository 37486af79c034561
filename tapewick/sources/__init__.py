"""I/O for the feed, the keyed log, stored tables and the shared scratch directory."""
