"""Silver layer: typed, normalized tables with one current row per key."""
