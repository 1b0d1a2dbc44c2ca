"""Models trained on the shop's tables. Each holds out what it predicts to avoid target leakage."""
