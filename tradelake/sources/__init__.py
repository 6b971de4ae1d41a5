"""Inputs of the lake: the delivered files, their header cells and their lines."""
