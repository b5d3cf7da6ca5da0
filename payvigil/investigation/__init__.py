"""Reports for fraud analysts: suspicious users, shared cards and account rings."""
