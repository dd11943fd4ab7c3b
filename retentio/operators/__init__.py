"""DataFrame operators: staging, history, marts and reports."""
