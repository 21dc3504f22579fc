"""Reports built on the marts: analytical queries, market overviews and chart data."""
