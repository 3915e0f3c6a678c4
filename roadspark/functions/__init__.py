"""Column expressions shared by operators: arrays of records, geometry, parameters."""
