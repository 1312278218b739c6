"""Structured Streaming jobs: change feeds and merges, bronze landing, windowed volumes, live KPIs and scoring."""
