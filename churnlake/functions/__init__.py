"""Column expressions used by the jobs: casts, JSON codecs, byte/text conversion and time buckets."""
