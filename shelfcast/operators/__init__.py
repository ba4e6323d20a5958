"""Generic DataFrame operators, independent of the sales schema. Column names are passed as arguments."""
