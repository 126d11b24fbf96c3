"""Column expressions shared by the operators: text rules, compiled lexicons, ordering and partitioning."""
