"""Input sources: raw JSON readers, validation into typed rows, and data folders."""
