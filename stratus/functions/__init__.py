"""Column-expression helpers: units, humidity and zone-safe time handling."""
