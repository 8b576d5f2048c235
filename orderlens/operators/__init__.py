"""DataFrame -> DataFrame stages: cleaning, features, audits, reports, dashboard panels and the model."""
