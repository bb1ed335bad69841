"""Column expressions for parsing and rendering the feeds (all JVM-side)."""
