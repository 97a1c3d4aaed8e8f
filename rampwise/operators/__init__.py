"""Generic DataFrame operators that return exact results on skewed data.

The operators are independent of the flight schema; column names are passed as arguments.
"""
