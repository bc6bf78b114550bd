"""Census data cleaning, profiling and income models."""
