"""Fit, tune, inspect, save and load the models that classify traffic as attack or normal."""
