"""Feature engineering, regressors, and model evaluation, selection and explainability."""
