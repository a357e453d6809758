"""Storage I/O: reading source files and writing tables."""
