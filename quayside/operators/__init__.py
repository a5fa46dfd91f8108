"""DataFrame-to-DataFrame operators: the logical plans of every job."""
