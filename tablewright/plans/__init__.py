"""Pipelines that chain operators for ingestion, cleaning, preparation, exploration and segmentation."""
