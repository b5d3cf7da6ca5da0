"""Evaluate risk scores against labels and convert scores into decisions."""
