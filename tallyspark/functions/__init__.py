"""Column-expression building blocks: comparison rules, value rendering, key specifications."""
