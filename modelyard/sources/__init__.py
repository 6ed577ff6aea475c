"""I/O utilities for reading tables, files and stored models, and writing results."""
