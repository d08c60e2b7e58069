"""Query plans built from the operators: reports, analytics and jobs."""
