"""Reports and recommendations based on movie ratings."""
