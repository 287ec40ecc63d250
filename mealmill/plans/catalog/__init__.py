"""Plans for the verified food catalog."""
