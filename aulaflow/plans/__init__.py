"""End-to-end reports and jobs, each composed from the operators."""
