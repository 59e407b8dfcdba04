"""Reading catalog tables and text lines; writing reports."""
