"""Text encoders and salary models, with distributed fitting and scoring."""
