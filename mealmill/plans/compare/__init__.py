"""Plans for pairwise dish comparisons."""
