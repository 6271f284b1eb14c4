"""Rating prediction models and the recommender that serves recommendations from them."""
