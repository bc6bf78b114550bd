"""Loan portfolio reports: volumes, rates and schools to target for sales."""
