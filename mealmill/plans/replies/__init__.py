"""Plans for ingesting vision model replies and measuring their quality."""
