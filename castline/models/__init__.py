"""Machine learning models. Each is trained, saved, and reloaded for inference."""
