"""Catalog reports, analytics and the daily job."""
