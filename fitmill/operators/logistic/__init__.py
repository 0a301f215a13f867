"""Logistic regression: model definition, scoring, and training with L-BFGS or gradient descent."""
