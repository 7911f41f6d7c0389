"""DataFrame-to-DataFrame operators: the analytic building blocks."""
