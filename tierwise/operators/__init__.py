"""DataFrame-to-DataFrame building blocks of the campaign jobs."""
