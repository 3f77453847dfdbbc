"""DataFrame -> DataFrame stages of the recommender."""
