"""Batch entry points. Each job reads and writes the locations passed to it and can be rerun."""
