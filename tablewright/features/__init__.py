"""Feature engineering stages that are fitted on training data and can transform any dataset."""
