"""End-to-end jobs built from the operators, and the named queries over a table store."""
