"""Web archives (WARC 1.1): a deduplicating writer and a reader that recovers records from corrupt files."""
