"""Forecasting, estimation, scoring and clustering models. Only a model's few parameters are collected to the driver."""
