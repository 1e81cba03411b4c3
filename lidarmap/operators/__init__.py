"""DataFrame operators: points, rasters, triangulation, visibility, rendering, requests."""
