"""Training, evaluation, scoring and explainability for the coverage-gap model."""
