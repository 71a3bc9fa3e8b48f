"""Graph algorithms on the item co-occurrence matrix."""
