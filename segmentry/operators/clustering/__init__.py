"""Euclidean k-means clustering: models, fitting and evaluation reports."""
