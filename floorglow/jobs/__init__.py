"""Batch jobs that take run parameters, chain operators and write the results to an output directory."""
