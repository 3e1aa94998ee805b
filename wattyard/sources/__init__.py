"""I/O for source tables, CSV files, fingerprints and versioned output folders."""
