"""Storage I/O: explicit schemas, partitioned folders, atomically updated tables and directory trees of saved pages."""
