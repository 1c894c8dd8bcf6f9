"""Load plans: the jobs that write to the warehouse."""
