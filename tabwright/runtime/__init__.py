"""Runtime utilities for all jobs: shared storage, size checks and concurrency."""
