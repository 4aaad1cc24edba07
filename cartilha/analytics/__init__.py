"""Descriptive analyses of targets, published results and student microdata."""
