"""Generic DataFrame operators, parameterized by column names and rules, with no procurement-specific logic."""
