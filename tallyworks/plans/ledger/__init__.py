"""General ledger jobs: the detailed extract, revenue and receivables reports, and controls."""
