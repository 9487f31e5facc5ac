"""Readers and writers: survey tables, modelling tables, stored models, caches, predictions."""
