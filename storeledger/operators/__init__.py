"""Operators: deduplication, dense keys, feed loaders, integrity checks
and fact generation, each a function of DataFrames."""
