"""The models and reports, composed from the operators."""
