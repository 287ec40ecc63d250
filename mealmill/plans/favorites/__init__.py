"""Plans for user favorites."""
