"""Sessions, shared scratch space and access to the cluster's file system."""
