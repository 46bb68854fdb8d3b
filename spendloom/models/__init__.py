"""Statistical models: execution rate forecasting, peer group clustering and budget line outlier detection."""
