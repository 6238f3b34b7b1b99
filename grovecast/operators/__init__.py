"""Generic DataFrame operators that are independent of any particular table.

All are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
