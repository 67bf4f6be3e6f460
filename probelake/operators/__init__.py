"""Composable DataFrame operators over measurements, listings and lines."""
