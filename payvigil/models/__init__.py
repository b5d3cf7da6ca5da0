"""Boosted tree models trained with k-fold cross-validation, and ensembles that blend their scores."""
