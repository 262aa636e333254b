"""Multiclass gradient-boosted trees on sparse binary features.

MLlib's boosted trees support only binary classification and have no leaf regularization. This
implementation follows Friedman (Greedy Function Approximation, 2001), with second-order gains and
L1 and L2 regularization. Each binary feature has one possible split, so no binning is needed.
"""
