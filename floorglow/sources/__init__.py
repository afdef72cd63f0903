"""Readers and writers for input tables, exchange files, partitioned outputs and the model store."""
