"""DataFrame operators: recommender transformations and the skew-resistant primitives they build on."""
