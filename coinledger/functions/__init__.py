"""Column expressions shared by every job: date text handling and payload lookups."""
