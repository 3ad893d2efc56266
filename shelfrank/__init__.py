"""PySpark jobs for product recommendation based on clicks, catalog attributes and orders."""

from shelfrank.settings import Settings

__all__ = ["Settings"]
