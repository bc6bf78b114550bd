"""Order and buyer pipelines: ingestion, data marts, retention and forecasting."""
