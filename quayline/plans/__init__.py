"""Cleaning jobs, reports and analyses composed from the operators."""
