"""Reports on what users search for."""
