"""Executor-side kernels that process one bounded batch of rows, and the small models that the operators fit."""
