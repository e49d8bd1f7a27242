"""The establishment classifier: training, scoring, storage and explanation."""
