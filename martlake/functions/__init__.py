"""Column expressions shared by the jobs: text parsing, dates and normalization."""
