"""Fitted and iterative models: survival curves, clustering, change points and predictions."""
