"""Generic DataFrame operators: grouped least squares, descriptives, series."""
