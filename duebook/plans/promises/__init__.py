"""Promises to pay and their outcomes."""
