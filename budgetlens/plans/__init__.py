"""Jobs that bind operators to landed tables, and multi-step batch plans."""
