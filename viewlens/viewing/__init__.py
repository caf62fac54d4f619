"""Reports on viewing activity by contract."""
