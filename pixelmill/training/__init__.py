"""Distributed training: exact full-batch gradient descent and replicated mini-batch gradient descent."""
