"""Simple, unoptimized reference implementations of the library's logic, and test data."""
