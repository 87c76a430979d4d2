"""DataFrame -> DataFrame operators: edits, cleaning, profiling and analytics."""
