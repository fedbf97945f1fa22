"""Column expressions for timestamps, time labels, company keys, responses and HLL sketches."""
