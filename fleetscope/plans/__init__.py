"""Composed jobs: model fitting, batch forecasting and the scheduled training run."""
