"""Financial controls that detect data quality issues, duplicate billing and other anomalies."""
