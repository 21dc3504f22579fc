"""ML models for price prediction, price profiles, generation anomalies and flow imputation."""
