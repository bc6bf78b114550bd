"""Table operators: domain-agnostic DataFrame transformations.

Each operator is designed for skewed inputs, where a single key may account for a large share of the rows.
"""
