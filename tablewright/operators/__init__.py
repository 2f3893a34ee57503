"""Generic DataFrame-in, DataFrame-out operators that are independent of any specific table."""
