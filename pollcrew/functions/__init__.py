"""Column expressions for the text, times and numbers found in sign-up data."""
