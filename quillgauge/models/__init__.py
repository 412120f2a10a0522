"""Models trained on the review, catalogue and profile data."""
