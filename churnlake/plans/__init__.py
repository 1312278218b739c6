"""Runnable jobs: each reads its input tables from a folder, runs the operators and returns the result."""
