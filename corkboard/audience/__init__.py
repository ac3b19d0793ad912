"""Audience engagement analytics: clicks, follow attribution and co-clicked posts."""
