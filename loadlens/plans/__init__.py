"""End-to-end jobs: reports, series, discovery, runs, derive and data quality."""
