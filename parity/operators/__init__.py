"""The checks themselves: each takes DataFrames and returns a lazy DataFrame."""
