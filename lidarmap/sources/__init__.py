"""Tables in and out: LAS deliveries, binary LAS files, the layer catalog, the point store, the request log."""
