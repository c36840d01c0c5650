"""Jobs that read landed data and update the warehouse. Safe to rerun after an interruption."""
