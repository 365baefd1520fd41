"""Fitted models: feature transformers, the two forests and the detector that combines them."""
