"""Demand models with distributed training and inference."""
