"""DataFrame operators that support training: sampling, batching, gradients, model averaging, scoring and evaluation."""
