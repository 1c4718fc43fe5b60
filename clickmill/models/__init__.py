"""Similarity, segmentation and recommendation models built on the prepared features."""
