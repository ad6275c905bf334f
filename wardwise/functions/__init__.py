"""Scalar expressions: calendar keys, boundary-counting differences, exact means, text cleaning."""
