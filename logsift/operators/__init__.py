"""DataFrame -> DataFrame operators shared by several jobs."""
