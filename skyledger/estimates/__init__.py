"""Sketches, samples and confidence intervals: estimates with known error, far cheaper than exact computation."""
