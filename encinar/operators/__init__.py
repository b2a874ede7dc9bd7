"""DataFrame -> DataFrame building blocks of the occurrence jobs."""
