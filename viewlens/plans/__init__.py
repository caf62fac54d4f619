"""End-to-end jobs that read input, compose operators, and store or publish the results."""
