"""DataFrame transformations for cleaning, auditing and profiling readings."""
