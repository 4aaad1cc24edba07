"""Bronze layer: raw batch loads and events with lineage metadata."""
