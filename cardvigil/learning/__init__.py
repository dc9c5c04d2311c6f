"""Models trained on stored transactions to detect what fixed rules miss."""
