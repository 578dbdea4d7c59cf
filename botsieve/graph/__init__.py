"""Graph jobs over follows and shared devices. Each iteration joins, aggregates and materializes its result."""
