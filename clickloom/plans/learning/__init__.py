"""Jobs for generic numeric data: feature files, linear classifiers and matrix decomposition."""
