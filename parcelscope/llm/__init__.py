"""Operators that turn raw web text into training data, each over plain DataFrames."""
