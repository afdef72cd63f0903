"""Render heat maps as PNG images inside Spark tasks, using only numpy and zlib."""
