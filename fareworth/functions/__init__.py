"""Column-level helpers: dates, bands, special functions, name similarity."""
