"""Plans for stored analyses."""
