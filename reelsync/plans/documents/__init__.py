"""Build the film, person and genre documents from the full catalog."""
