"""I/O for tables with explicit schemas, the store and the cluster's shared scratch directory."""
