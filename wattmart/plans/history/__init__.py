"""Maintain the history tables: merge incoming data and resolve revisions."""
