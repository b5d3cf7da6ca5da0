"""I/O for input tables, raw CSV lines, stored tables, outputs and scratch space."""
