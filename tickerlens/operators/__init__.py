"""Operators over price and company DataFrames: filters, per-period statistics, sector rankings, the similarity join, quality views and upserts."""
