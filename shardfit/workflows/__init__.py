"""Workflows that run multiple fits or persist tables: hyperparameter tuning, optimizer comparison, model refresh."""
