"""Structured Streaming jobs. Each run processes all available input, and the next resumes from its checkpoint."""
