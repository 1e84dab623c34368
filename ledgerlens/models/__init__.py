"""MLlib training, evaluation, persistence and scoring of subscription and education models."""
