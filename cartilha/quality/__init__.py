"""Data quality checks, the release gate and failure diagnostics."""
