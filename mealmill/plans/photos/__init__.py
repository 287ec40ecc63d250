"""Plans for processing photos, from upload to the vision model request."""
