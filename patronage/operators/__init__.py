"""Analysis pipeline steps. Each takes DataFrames and returns a DataFrame or a model."""
