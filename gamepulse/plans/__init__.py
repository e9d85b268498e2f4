"""Multi-step plans: the report chains and the jobs that write their tables."""
