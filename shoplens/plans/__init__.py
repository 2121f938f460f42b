"""Table-level jobs: read raw tables from a directory and build marts, checks and profiles."""
