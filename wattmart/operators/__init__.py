"""DataFrame operations shared across jobs and designed to handle data skew."""
