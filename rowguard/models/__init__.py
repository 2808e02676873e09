"""Models trained on the claims, the request log and the crosswalk."""
