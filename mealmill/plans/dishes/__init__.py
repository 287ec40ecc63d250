"""Plans for cross-user dish analytics and catalog coverage."""
