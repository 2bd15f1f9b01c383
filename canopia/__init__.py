"""Canopy clustering of named numeric vectors on Spark.

Points are rows ``(point_id, name, features array<double>)``. The engine groups
them into coarse canopies by Manhattan (L1) distance, shares a budget of k
centroids among the canopies by size, runs k-means inside each canopy and labels
every point with a cluster number. Each stage is a plain function over
DataFrames; ``canopia.plans`` chains them into the named jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
