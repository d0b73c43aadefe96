"""Working with the cluster: the session, scratch space, size checks and concurrent actions."""
