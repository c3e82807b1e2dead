"""Classifier families, hyperparameter tuning and the model store."""
