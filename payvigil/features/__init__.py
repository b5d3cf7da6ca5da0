"""Per-user features from registrations and payment attempts, and the combined feature matrix."""
