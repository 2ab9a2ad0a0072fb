"""Distributed Gaussian process regression.

The model is ``y = X b + w(s) + e``: a linear mean, a spatial effect with Matern covariance, and
independent noise (the nugget). Following Vecchia (1988), each sample is conditioned on a few nearest
neighbors among the preceding samples, which turns the log-likelihood into a sum over rows.

Samples are partitioned into compact spatial tiles, each extended with the neighbors it needs from other tiles.
Each subsequent evaluation is a single pass over the tiles that returns a few sums.

The functions take *points*: a DataFrame with a unique ``id`` (bigint), which also orders the
samples, and coordinates ``loc`` (array of double). Models also need the outcome ``y`` and, unless
the mean is constant, covariates ``x`` (array of double). An optional ``group`` (bigint) splits the
points into independent datasets.
"""
