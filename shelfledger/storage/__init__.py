"""Storage for job outputs: scratch space and warehouse tables."""
