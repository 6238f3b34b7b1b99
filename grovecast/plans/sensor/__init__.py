"""Sensor recordings: classifies a subject's state from 30 time steps of 13 channels."""
