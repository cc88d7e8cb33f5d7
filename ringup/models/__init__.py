"""Statistical models. To prevent label leakage, no row is scored by a model trained on its label."""
