"""PII detection and redaction using only built-in SQL functions.

`candidates` generates overlapping spans with high recall, `model` scores them with gradient-boosted
trees and calibrated thresholds, and `redaction` selects and replaces them. `examples` generates
synthetic training data for users who have no labelled text of their own.
"""
