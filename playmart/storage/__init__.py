"""Table storage: the warehouse folder, catalog registration, physical layouts and scratch space."""
