"""Incremental maintenance of tables partitioned by day. Only affected partitions are rewritten."""
