"""lidarmap: lidar point clouds to elevation models, viewsheds and map tiles on Spark.

Subpackages:

- ``functions``: column expressions (web-map grid, CRS, colours).
- ``sources``: tables in and out (LAS deliveries, binary LAS files, the layer
  catalog, the point store, the tile request log).
- ``operators``: DataFrame operators (points, rasters, triangulation,
  visibility, rendering, requests).
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: the continuous jobs.
"""

__version__ = "0.1.0"
