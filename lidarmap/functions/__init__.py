"""Column expressions: web-map grid, coordinate reference systems, colours."""
