"""Input readers and table management: all storage and catalog access."""
