"""Utilities for folders and small files on shared cluster storage."""
