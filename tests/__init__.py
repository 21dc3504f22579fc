"""Tests for the wattmart library."""
