"""Models trained on historical flights. Training is deterministic: the same flights give the same predictions."""

from datetime import date

# Default train/test split: models train on flights before this date and score flights on or after it.
TRAINING_CUTOFF = date(2023, 1, 1)
