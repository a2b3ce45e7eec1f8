"""Reading and writing the project's tables and external sources."""
