"""Column expressions shared by the operators: place rules, geodesy, time and rounding."""
