"""Table definitions, transformations and reports for the retail warehouse."""
