"""Data quality reports on issues in the landed files and their impact on the totals."""
