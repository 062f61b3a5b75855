"""Spark DataFrame operators: rows, sequences, imputation, dimensions and text jobs."""
