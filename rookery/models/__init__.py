"""Models for churn, game outcomes, player clusters and game volume.

Each model aggregates rows with identical features into weighted examples. Iterative training runs
on those aggregates, and scoring is a plain column expression.
"""
