"""Models trained on a site's own records.

Each job trains on data available before a cutoff, saves the model, applies the saved model,
and reports metrics on the later, held-out rows.
"""

TRAINING_CUTOFF = "2024-10-01"
