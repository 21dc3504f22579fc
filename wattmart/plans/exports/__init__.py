"""Clean and audit the generation and price CSV exports."""
