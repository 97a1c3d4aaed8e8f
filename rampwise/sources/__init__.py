"""Storage I/O. Paths can point to any Hadoop-compatible file system."""
