"""Readers for daily input files, manually maintained CSV files and archived tables."""
