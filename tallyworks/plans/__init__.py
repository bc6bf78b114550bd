"""Batch jobs, organised into one package per business domain.

Jobs take DataFrames and parameters. Each package's ``queries`` module runs its jobs against a folder of source
tables with default parameters, and an accompanying ``.sql`` file provides the equivalent plain SQL.
"""
