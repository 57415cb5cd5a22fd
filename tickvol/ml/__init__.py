"""MLlib fits: least squares, boosted trees with early stopping, search and evaluation."""
