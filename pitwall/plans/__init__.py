"""Jobs composed from the operators: loads, presentation tables, analyses."""
