"""Learners, ensembles, pipelines and model selection."""
