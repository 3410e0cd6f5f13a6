"""Readers for landed files, responses, reports and buoy text."""
