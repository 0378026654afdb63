"""Recipes, training, tuning, explanation and the named jobs."""
