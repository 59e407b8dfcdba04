"""Column expressions shared by every catalog job."""
