"""DataFrame transformations. Each processes all input seasons or sessions in a single query plan."""
