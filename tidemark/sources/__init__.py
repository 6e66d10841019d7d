"""Reading raw tables and writing managed tables."""
