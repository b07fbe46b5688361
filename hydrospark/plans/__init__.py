"""Jobs that chain operators to produce persisted, documented tables. Every job is safe to rerun."""
