"""DataFrame operators: cleaning, star schema, marts, checks and reports."""
