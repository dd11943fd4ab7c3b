"""Scalar column expressions shared by the jobs."""
