"""Wine quality classification: compare tree ensembles and deploy the best model."""
