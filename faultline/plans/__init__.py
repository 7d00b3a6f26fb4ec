"""End-to-end jobs: load, refresh, report and export."""
