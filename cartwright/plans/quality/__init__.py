"""Data quality and cleansing: profiling, key checks, and outlier, anomaly and crawler detection."""
