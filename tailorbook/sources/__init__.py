"""Reading raw tables and writing published ones."""
