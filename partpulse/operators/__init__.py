"""DataFrame -> DataFrame building blocks of the parts-market jobs."""
