"""Column expressions shared by the operators: time, geometry and ids."""
