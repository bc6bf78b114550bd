"""Business reporting and data preparation jobs for PySpark.

The package contains column expressions (``functions``), domain-agnostic DataFrame transformations (``operators``),
readers and writers (``sources``), batch jobs for each domain (``plans``), and jobs that update their results as
files arrive (``streaming``).
"""

__version__ = "0.1.0"
