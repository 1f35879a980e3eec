"""Column expressions shared by the operators: time arithmetic, windows and the sighting payload rules."""
