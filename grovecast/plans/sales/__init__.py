"""Retail sales: predicts units sold from store, product and calendar features."""
