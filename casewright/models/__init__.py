"""Classifiers: settings, preprocessing, training, persistence and inspection."""
