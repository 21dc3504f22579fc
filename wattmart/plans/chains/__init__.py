"""End-to-end pipelines that run several jobs in order, such as the daily run and initial load."""
