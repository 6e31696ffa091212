"""DataFrame-to-DataFrame business operators, grouped by domain."""
