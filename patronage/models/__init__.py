"""Models as plain value objects whose size is independent of the training data."""

# Default seed for all randomness in model fitting.
DEFAULT_SEED = 42
