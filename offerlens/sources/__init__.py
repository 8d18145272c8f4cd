"""Readers for crawl tables, indexes, archives, event exports and HTML folders."""
