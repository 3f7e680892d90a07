"""K-means and k-modes, cluster assignment from given centers, and reports on labelled rows."""
