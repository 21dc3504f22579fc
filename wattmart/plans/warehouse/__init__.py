"""The fact table, its downstream marts, and their data tests."""
