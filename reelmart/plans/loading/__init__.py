"""Build the star schema from catalog exports, load it incrementally, and export it downstream."""
