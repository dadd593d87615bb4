"""Report queries and batch jobs built from the operators."""
