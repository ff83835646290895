"""Neural network definitions and the numerical kernels a task runs on each batch of its partition."""
