"""Build user labels, scores, profiles and households."""
