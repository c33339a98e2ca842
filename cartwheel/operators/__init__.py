"""DataFrame operators: quality, sales, baskets, heavy hitters, event counts, segmentation and ingress."""
