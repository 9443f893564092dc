"""DataFrame operators: schema pairing, row alignment, cell diffs, key sets and profiles."""
