"""DataFrame -> DataFrame building blocks. Column names are parameters with sensible defaults."""
