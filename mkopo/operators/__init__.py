"""DataFrame -> DataFrame building blocks, with fitted state where needed."""
