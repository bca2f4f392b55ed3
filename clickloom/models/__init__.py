"""Models for rating matrix factorization, purchase scoring, linear classification and matrix decomposition."""
