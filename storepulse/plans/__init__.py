"""Jobs and named queries that compose the operators over stored tables."""
