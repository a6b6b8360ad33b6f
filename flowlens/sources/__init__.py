"""Readers: tables, the column descriptor, capture files and saved centroids."""
