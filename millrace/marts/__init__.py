"""Data marts, each implemented as a function from refined or raw DataFrames to a DataFrame."""
