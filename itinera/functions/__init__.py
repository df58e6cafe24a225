"""Column-level functions: code maps, text parsing, flags, dates and ids."""
