"""Graph algorithms, sketches and machine learning models for card transactions."""
