"""Readers for the service's tables and the landing folder."""
