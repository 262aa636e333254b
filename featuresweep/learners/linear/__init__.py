"""L2-regularized linear models, with all penalties and folds trained in shared passes over the data.

MLlib trains one model per pass, and its internal standardization slows convergence when an unscaled
penalty is applied to rare features. Here, each pass computes the loss and gradient of all active
fits, so a full sweep takes only as many passes as its slowest fit.
"""
