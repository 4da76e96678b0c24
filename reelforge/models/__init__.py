"""Machine learning jobs based on ratings, title metadata and overviews."""
