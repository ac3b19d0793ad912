"""Models trained on the post history: regions, categories, follower effects and recommendations."""
