"""DataFrame -> DataFrame operators grouped by report family."""
