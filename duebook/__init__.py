"""Spark jobs for a debt-collection agency's commission, cash and portfolio data."""

from duebook.settings import Markers, Settings

__all__ = ["Markers", "Settings"]
