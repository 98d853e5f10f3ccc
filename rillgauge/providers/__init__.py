"""Provider-specific column mappings, file layouts and row filters."""
