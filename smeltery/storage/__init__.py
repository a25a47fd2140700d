"""Output storage: scratch directories, partitioned directories and atomically updated tables."""
