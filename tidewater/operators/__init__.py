"""Staging, joining and data-quality operators over DataFrames."""
